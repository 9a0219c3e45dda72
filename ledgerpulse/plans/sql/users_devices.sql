SELECT bank_users.*, devices_type
FROM bank_users LEFT JOIN devices USING (user_id)
