WITH events AS (${total_timeline}),
instants AS (
    SELECT user_id AS owner, created_date AS moment, count(*) AS size,
           any_value(transactions_type) AS its_type, any_value(reason) AS its_reason
    FROM events
    GROUP BY ALL
),
looking_back AS (
    SELECT
        owner, moment,
        (sum(size) OVER history - size + 1)::BIGINT AS numbered_actions,
        lag(if(size = 1, moment, NULL)) OVER history AS created_date_1,
        lag(if(size = 1, its_type, NULL)) OVER history AS transactions_type_1,
        lag(if(size = 1, its_reason, NULL)) OVER history AS reason_1
    FROM instants
    WINDOW history AS (PARTITION BY owner ORDER BY moment NULLS FIRST)
)
SELECT
    * EXCLUDE (owner, moment),
    date_diff('hour', created_date_1, created_date) AS hours_since_last_activity,
    date_sub('hour', created_date_1, created_date) AS elapsed_hours
FROM events
LEFT JOIN looking_back ON owner = user_id AND moment IS NOT DISTINCT FROM created_date
