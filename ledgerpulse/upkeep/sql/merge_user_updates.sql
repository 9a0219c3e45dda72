SELECT * EXCLUDE (update_id, changed_at, change_type), changed_at AS last_changed_at
FROM (FROM bank_users UNION ALL BY NAME FROM user_updates)
QUALIFY change_type IS DISTINCT FROM 'DELETE'
    AND 1 = row_number() OVER (
        PARTITION BY user_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    )
