SELECT
    grouping(country, generation, plan, cohort) AS rolled_up, country, generation, plan, cohort,
    count(*) AS nb_users, count(nb_transactions) AS active_users,
    sum(coalesce(nb_transactions, 0))::BIGINT AS nb_transactions,
    sum(coalesce(notif_count, 0))::BIGINT AS notif_count,
    avg(ratio_international) AS avg_ratio_international,
    median(days_sub_first) AS median_days_sub_first
FROM (${user_dash})
GROUP BY CUBE (country, generation, plan, cohort)
HAVING count(*) > 0
