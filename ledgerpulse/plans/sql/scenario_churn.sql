-- The churn model within each of the enclosing statement's `scenarios`.
WITH actions AS (FROM (${scenario_events}) WHERE reason IS NULL),
instants AS (
    SELECT
        scenario, user_id, created_date,
        lag(if(count(*) = 1, created_date, NULL))
            OVER (PARTITION BY scenario, user_id ORDER BY created_date NULLS FIRST) AS time_before
    FROM actions
    GROUP BY scenario, user_id, created_date
),
gaps AS (
    SELECT
        *,
        if(hour_mode = 'boundary', date_diff('hour', time_before, created_date),
           date_sub('hour', time_before, created_date)) AS gap
    FROM actions LEFT JOIN instants USING (scenario, user_id, created_date)
),
users AS (
    SELECT
        scenario, user_id, as_of, cutoff, count(*) AS n,
        list(gap ORDER BY gap NULLS FIRST) AS sorted,
        sum(gap)::DOUBLE / count(gap) / 24 AS avg_day_between_transaction,
        (max(created_date) FILTER (is_signup))::DATE AS signup_day,
        if(bool_or(is_signup), max(created_date) FILTER (completed), NULL)::DATE
            AS last_action_date,
        count(*) FILTER (completed) AS nb_completed
    FROM gaps
    GROUP BY ALL
)
SELECT
    * EXCLUDE (n, sorted, as_of, cutoff),
    if(n < 4, 0, coalesce(sorted[(4 * n + 4) // 5], 0)) / 24 AS _80th_percentile,
    as_of - last_action_date AS days_since_last_transaction,
    CASE WHEN avg_day_between_transaction NOTNULL THEN
        last_action_date + round(greatest(_80th_percentile, avg_day_between_transaction))::INT
    END AS churned_date,
    ((signup_day NOTNULL AND (churned_date = signup_day OR churned_date <= cutoff)) IS TRUE)::BIGINT
        AS churned
FROM users
