SELECT
    row_number() OVER (
        ORDER BY user_id NULLS FIRST, created_date NULLS FIRST,
                 transactions_type NULLS FIRST, reason NULLS FIRST
    ) AS event_number,
    *
FROM (${total_timeline})
