SELECT
    *,
    try_divide(international_amount, global_amount) AS ratio_international,
    try_divide(national_amount, global_amount) AS ratio_national
FROM (
    SELECT
        user_id,
        double(sum(if(abroad, amount, 0))) AS international_amount,
        double(sum(if(abroad, 0, amount))) AS national_amount,
        double(sum(amount)) AS global_amount
    FROM (${payments})
    GROUP BY ALL
)
