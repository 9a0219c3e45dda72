SELECT * FROM (${completed_transactions}) WHERE user_id NOTNULL AND created_date NOTNULL
