SELECT DISTINCT
    * EXCLUDE (description), (loaded_at > created_date + INTERVAL 48 HOUR) IS TRUE AS is_late
FROM bank_transactions
