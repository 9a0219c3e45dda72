-- Each user's features from the rows dated before the day in `snapshot`, which the enclosing
-- statement defines.
WITH early_users AS (FROM bank_users WHERE created_date < (FROM snapshot)),
early_transactions AS (FROM bank_transactions WHERE created_date < (FROM snapshot)),
early_notifications AS (FROM notifications WHERE created_date < (FROM snapshot))
SELECT (FROM snapshot) AS day, feature, x
FROM (
    WITH bank_users AS (FROM early_users), bank_transactions AS (FROM early_transactions),
        notifications AS (FROM early_notifications)
    SELECT COLUMNS(* EXCLUDE (user_id))::DOUBLE FROM (${engagement_score_kpi})
) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))
