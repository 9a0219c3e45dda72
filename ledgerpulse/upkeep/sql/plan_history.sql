WITH versions AS (
    SELECT user_id, changed_at, plan, change_type IS DISTINCT FROM 'DELETE' AS alive
    FROM (FROM bank_users UNION ALL BY NAME FROM user_updates)
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY update_id DESC) = 1
),
turns AS (
    FROM versions
    WINDOW history AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
    QUALIFY NOT (
        alive AND lag(alive, 1, false) OVER history
        AND plan IS NOT DISTINCT FROM lag(plan) OVER history
    )
)
SELECT
    user_id, (sum(alive::INT) OVER turning)::BIGINT AS period_number, plan,
    changed_at AS valid_from, lead(changed_at) OVER turning AS valid_to
FROM turns
WINDOW turning AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
QUALIFY alive
