WITH RECURSIVE weeks AS (
    SELECT
        user_id, {name: plan} AS chain, date_trunc('week', created_date) AS first_week,
        unnest(generate_series(first_week, TIMESTAMP '2019-05-06', INTERVAL 7 DAY)) AS week
    FROM bank_users
),
states AS (
    SELECT
        user_id, chain, week,
        max(if(active OR week = first_week, week, NULL)) OVER (PARTITION BY user_id ORDER BY week)
            AS last_active,
        least(date_diff('day', last_active, week) // 7, 8) AS state
    FROM weeks
    LEFT JOIN (
        SELECT DISTINCT user_id, date_trunc('week', created_date) AS week, true AS active
        FROM (${dated_activity})
    ) USING (user_id, week)
),
chances AS (
    SELECT chain, state, target, count(*) / sum(count(*)) OVER (PARTITION BY chain, state) AS chance
    FROM (SELECT *, lead(state) OVER (PARTITION BY user_id ORDER BY week) AS target FROM states)
    WHERE target NOTNULL
    GROUP BY chain, state, target
),
course (chain, ahead, state, users) AS (
    SELECT chain, 0, state, count(*)::DOUBLE FROM states WHERE week = '2019-05-06' GROUP BY ALL
    UNION ALL
    SELECT chain, ahead + 1, coalesce(target, state), sum(users * coalesce(chance, 1))
    FROM course LEFT JOIN chances USING (chain, state)
    WHERE ahead < 52
    GROUP BY ALL
)
SELECT
    chain.name AS plan, ahead AS weeks_ahead, state AS idle_weeks,
    coalesce(users, 0) AS expected_users
FROM (FROM (SELECT DISTINCT chain FROM states), range(1, 53) a (ahead), range(9) s (state))
LEFT JOIN course USING (chain, ahead, state)
