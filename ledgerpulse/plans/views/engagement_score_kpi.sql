WITH reactions AS (
    SELECT
        user_id,
        sum(if(after_notification, notifications, 0)) AS pairs,
        try_divide(
            sum(gap_hours * transactions) FILTER (WHERE after_notification),
            sum(transactions) FILTER (WHERE after_notification AND gap_hours IS NOT NULL)
        ) AS response_hours
    FROM (${event_instants})
    GROUP BY ALL
),
travels AS (
    SELECT user_id, count_if(abroad) AS nb_international_country FROM (${payments}) GROUP BY ALL
),
features AS (
    SELECT
        user_id,
        ${fatigue_score} AS consecutive_notification,
        saved.avg_day_between_transaction * 24 - response_hours AS hours_gained,
        ${receptiveness_band} AS receptive_notif_in_hours,
        profile.days_sub_last AS life_time_in_days,
        ${plan_tier} AS type_of_card,
        profile.nb_transactions,
        -- In whole hundredths, so that no rounding error decides a half.
        (profile.nb_transactions * 200 + abs(life_time_in_days))
            div nullif(life_time_in_days * 2, 0) / 100 AS nb_trans_life_time,
        nb_international_country
    FROM reactions
    LEFT JOIN ${saved_churn} AS saved USING (user_id)
    LEFT JOIN ${models}.user_dash AS profile USING (user_id)
    LEFT JOIN travels USING (user_id)
)
SELECT user_id, ${feature_columns} FROM features
UNION ALL
-- Events without a user share one row, and form no pairs. Kept apart, they leave the work above the
-- same for the score's population, which counts that row, and for a join, which leaves it out.
SELECT NULL, ${fatigue_score}, NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT 0 AS pairs)
WHERE EXISTS (SELECT * FROM (${timeline}) WHERE user_id IS NULL)
