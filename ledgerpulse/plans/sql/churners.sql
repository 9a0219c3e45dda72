WITH dated AS (
    SELECT
        *,
        CASE WHEN avg_day_between_transaction NOTNULL THEN
            last_action_date + round(greatest(_80th_percentile, avg_day_between_transaction))::INT
        END AS churned_date,
        churned_date <= DATE '2019-05-01' AS settled
    FROM (${activity_cadence})
    LEFT JOIN (
        FROM (${signup_cohort})
        JOIN bank_users USING (user_id)
        LEFT JOIN (${activity_summary}) USING (user_id)
    ) USING (user_id)
)
SELECT
    user_id, _80th_percentile, avg_day_between_transaction,
    DATE '2019-05-16' - last_action_date AS days_since_last_transaction,
    churned_date, created_date, last_action_date,
    CASE settled WHEN true THEN date_diff('month', cohort, churned_date)
                 WHEN false THEN NULL ELSE 0 END AS month_when_churned,
    CASE WHEN churned_date = subscription_date THEN 1
         WHEN settled THEN churned_date - subscription_date END AS day_when_churned,
    cohort,
    (day_when_churned NOTNULL)::BIGINT AS churned
FROM dated
