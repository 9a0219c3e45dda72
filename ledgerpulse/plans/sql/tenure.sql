SELECT
    user_id, subscription_date,
    first_action_date - subscription_date AS days_sub_first,
    last_action_date - subscription_date AS days_sub_last
FROM (${signup_cohort}) LEFT JOIN (${activity_summary}) USING (user_id)
