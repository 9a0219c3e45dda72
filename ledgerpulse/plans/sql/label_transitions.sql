-- The name of each transition, by the kinds of the event and of its predecessor.
WITH names (kind, kind_before, description) AS (
    VALUES ('signup', 'signup', 'creation_of_account'),
           ('signup', 'transaction', 'creation_of_account'),
           ('signup', 'notification', 'creation_of_account'),
           ('transaction', 'signup', 'transaction_after_creation'),
           ('transaction', 'transaction', 'transaction_after_transaction'),
           ('transaction', 'notification', '1_transaction_after_notif'),
           ('notification', 'signup', 'notif_after_creation'),
           ('notification', 'transaction', NULL),
           ('notification', 'notification', 'consecutive_notif')
),
kinds AS (
    SELECT
        *,
        CASE WHEN transactions_type NOTNULL THEN 'transaction'
             WHEN reason NOTNULL THEN 'notification' ELSE 'signup' END AS kind,
        CASE WHEN transactions_type_1 NOTNULL THEN 'transaction'
             WHEN reason_1 NOTNULL THEN 'notification' ELSE 'signup' END AS kind_before
    FROM (${previous_event})
)
SELECT
    user_id, created_date, transactions_type, reason, hours_since_last_activity, description,
    (description IS NOT DISTINCT FROM 'consecutive_notif')::BIGINT AS consecutive_notification
FROM kinds JOIN names USING (kind, kind_before)
