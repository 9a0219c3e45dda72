WITH trials AS (
    SELECT
        assignment_id, campaign, arm,
        (count(transaction_id) > 0)::INT AS responded, coalesce(sum(amount_usd), 0) AS spend
    FROM (SELECT DISTINCT * FROM campaign_assignments SEMI JOIN bank_users USING (user_id)) a
    LEFT JOIN (SELECT DISTINCT * FROM campaign_transactions WHERE transactions_state = 'COMPLETED') t
        ON t.user_id = a.user_id
        AND created_date > assigned_at AND created_date <= assigned_at + INTERVAL 24 HOUR
    WHERE arm IN ('SENT', 'HELD_OUT') AND assigned_at IS NOT NULL
    GROUP BY ALL
), arms AS (
    SELECT
        campaign,
        count(*) FILTER (arm = 'SENT') AS nb_sent,
        count(*) FILTER (arm = 'HELD_OUT') AS nb_held_out,
        avg(responded) FILTER (arm = 'SENT') AS sent_rate,
        avg(responded) FILTER (arm = 'HELD_OUT') AS held_out_rate,
        avg(spend) FILTER (arm = 'SENT') - avg(spend) FILTER (arm = 'HELD_OUT') AS extra
    FROM trials GROUP BY ALL
)
SELECT
    * EXCLUDE (extra),
    sent_rate - held_out_rate AS rate_difference,
    1.96 * sqrt(
        sent_rate * (1 - sent_rate) / nb_sent + held_out_rate * (1 - held_out_rate) / nb_held_out
    ) AS margin_95,
    nb_sent * extra AS extra_amount,
    (nb_sent - nb_held_out) * (nb_sent - nb_held_out) <= 9 * (nb_sent + nb_held_out) AS is_balanced
FROM arms
