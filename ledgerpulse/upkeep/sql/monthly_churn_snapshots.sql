WITH scenarios (
    scenario, dated_before, loaded_before, completed_only, hour_mode, as_of, cutoff
) AS (
    SELECT day::DATE, day, NULL::TIMESTAMP, false, 'boundary', day::DATE, day::DATE
    FROM generate_series(DATE '2018-02-01', DATE '2019-05-01', INTERVAL 1 MONTH) months (day)
)
SELECT
    scenario AS snapshot_date, user_id, _80th_percentile, avg_day_between_transaction,
    days_since_last_transaction, churned_date, churned
FROM (${scenario_churn})
WHERE user_id NOTNULL
