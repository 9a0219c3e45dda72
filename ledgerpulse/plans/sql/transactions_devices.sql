SELECT bank_transactions.*, devices_type
FROM bank_transactions LEFT JOIN devices USING (user_id)
