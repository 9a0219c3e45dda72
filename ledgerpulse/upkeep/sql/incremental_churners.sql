WITH scenarios (
    scenario, dated_before, loaded_before, completed_only, hour_mode, as_of, cutoff
) AS (
    SELECT batch::BIGINT, NULL::TIMESTAMP, until::TIMESTAMP, false, 'boundary',
           DATE '2019-05-16', DATE '2019-05-01'
    FROM (VALUES (1, '2019-04-01'), (2, '2019-05-01'), (3, NULL)) loads (batch, until)
)
SELECT
    scenario AS batch_number, user_id, churned_date, churned,
    lag(churned_date) OVER loads AS previous_churned_date,
    lag(churned) OVER loads AS previous_churned
FROM (${scenario_churn})
WINDOW loads AS (PARTITION BY user_id ORDER BY scenario)
QUALIFY churned_date IS DISTINCT FROM previous_churned_date
    OR churned IS DISTINCT FROM previous_churned
