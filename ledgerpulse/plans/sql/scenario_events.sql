-- The events that each row of `scenarios` sees. The enclosing statement defines that table as
-- (scenario, dated_before, loaded_before, completed_only, hour_mode, as_of, cutoff).
SELECT *
FROM scenarios, (
    SELECT user_id, created_date, true AS is_signup FROM bank_users
    UNION ALL BY NAME
    SELECT user_id, created_date, loaded_at, transactions_type,
           transactions_state IS NOT DISTINCT FROM 'COMPLETED' AS completed
    FROM bank_transactions
    UNION ALL BY NAME
    SELECT user_id, created_date, loaded_at, reason FROM notifications
)
WHERE (dated_before IS NULL OR created_date < dated_before)
  AND (loaded_at < loaded_before) IS NOT FALSE
  AND (NOT completed_only OR completed IS NOT FALSE)
