-- The tier of each subscription plan.
WITH tiers (plan, tier) AS (
    VALUES ('STANDARD', 1), ('PREMIUM', 2), ('PREMIUM_OFFER', 2), ('PREMIUM_FREE', 2),
           ('METAL', 3), ('METAL_FREE', 3)
)
SELECT user_id, plan, tier::BIGINT AS type_of_card
FROM bank_users LEFT JOIN tiers USING (plan)
