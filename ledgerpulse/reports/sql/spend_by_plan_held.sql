WITH totals AS (
    SELECT
        date_trunc('month', created_date)::DATE AS month_start, plan, count(*) AS nb_transactions,
        count(DISTINCT payment.user_id) AS nb_users,
        coalesce(sum(amount_usd), 0)::DOUBLE AS global_amount,
        coalesce(sum(international_amount), 0)::DOUBLE AS international_amount
    FROM (${tag_cross_border}) payment
    LEFT JOIN (${plan_history}) period
        ON period.user_id = payment.user_id
        AND created_date >= coalesce(valid_from, '-infinity')
        AND created_date < coalesce(valid_to, 'infinity')
    WHERE payment.user_id NOTNULL AND created_date NOTNULL
    GROUP BY ALL
)
SELECT *, international_amount / nullif(global_amount, 0) AS ratio_international FROM totals
