SELECT
    user_id, nb_transactions, days_sub_last AS life_time_in_days,
    round(nb_transactions * 100 / nullif(days_sub_last, 0))::BIGINT / 100 AS nb_trans_life_time
FROM (${tenure}) LEFT JOIN (${activity_summary}) USING (user_id)
