WITH scenarios (
    scenario, dated_before, loaded_before, completed_only, hour_mode, as_of, cutoff
) AS (
    SELECT [states, mode], NULL::TIMESTAMP, NULL::TIMESTAMP, states = 'completed', mode,
           DATE '2019-05-16', DATE '2019-05-01'
    FROM unnest(['all', 'completed']) s (states), unnest(['boundary', 'elapsed']) m (mode)
)
SELECT
    user_id, scenario[1] AS state_filter, scenario[2] AS hour_mode, _80th_percentile,
    avg_day_between_transaction, churned_date, churned
FROM (${scenario_churn}) SEMI JOIN bank_users USING (user_id)
