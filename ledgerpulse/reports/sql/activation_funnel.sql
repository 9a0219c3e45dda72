WITH payments AS (${dated_activity}),
tagged AS (${tag_cross_border}),
signups AS (SELECT user_id AS id, created_date AS step_0 FROM bank_users WHERE step_0 NOTNULL),
topups AS (
    SELECT *, (
        SELECT min(created_date) FROM payments
        WHERE user_id = id AND transactions_type = 'TOPUP' AND created_date >= step_0
    ) AS step_1
    FROM signups
),
cards AS (
    SELECT *, (
        SELECT min(created_date) FROM payments
        WHERE user_id = id AND transactions_type = 'CARD_PAYMENT' AND created_date > step_1
    ) AS step_2
    FROM topups
),
abroad AS (
    SELECT *, (
        SELECT min(created_date) FROM tagged
        WHERE user_id = id AND is_international = 1 AND created_date >= step_2
    ) AS step_3
    FROM cards
)
SELECT
    date_trunc('month', step_0)::DATE AS cohort, count(*) AS signed_up, count(step_1) AS topped_up,
    count(step_2) AS paid_by_card, count(step_3) AS paid_abroad,
    median(date_diff('hour', step_0, step_1)) AS median_hours_to_topup
FROM abroad
GROUP BY ALL
