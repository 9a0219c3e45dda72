WITH split AS (
    SELECT line_id, [nullif(trim(field, ' '), '') FOR field IN string_split(raw_line, ',')] AS f
    FROM transaction_lines
),
judged AS (
    SELECT
        *,
        CASE WHEN len(f) IS DISTINCT FROM 7 THEN 'bad_shape'
             WHEN f[1] = 'transaction_id' THEN 'header'
             WHEN f[1] IS NULL OR NOT regexp_full_match(f[1], '[0-9]{1,18}')
                  OR NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_id'
             WHEN f[3] IS DISTINCT FROM try_cast(f[3] AS TIMESTAMP)::VARCHAR
                  OR length(f[3]) <> 19 THEN 'bad_time'
             WHEN NOT regexp_full_match(f[6], '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN 'bad_amount'
        END AS fault
    FROM split
),
ranked AS (
    SELECT
        line_id,
        line_id = min(line_id) OVER (PARTITION BY fault, try_cast(f[1] AS BIGINT)) AS is_first,
        coalesce(fault, if(is_first, 'loaded', 'repeat')) AS status,
        if(status = 'loaded', f, NULL) AS kept
    FROM judged
)
SELECT
    line_id, status, kept[1]::BIGINT AS transaction_id, kept[2]::BIGINT AS user_id,
    kept[3]::TIMESTAMP AS created_date, kept[4] AS transactions_type, kept[5] AS transactions_state,
    kept[6]::DECIMAL(18, 2) AS amount_usd, kept[7] AS ea_merchant_country
FROM ranked
