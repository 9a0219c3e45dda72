SELECT
    user_id, age, generation, country, city, subscription_date, cohort, first_action_date,
    last_action_date, days_sub_first, days_sub_last, user_settings_crypto_unlocked, plan,
    attributes_notifications_marketing_push, attributes_notifications_marketing_email,
    num_contacts, num_referrals, num_successful_referrals, devices_type, nb_transactions,
    avg_amount_usd_completed, ratio_international, notif_count
FROM (${users_devices})
JOIN (${age_generation}) USING (user_id)
JOIN (${tenure}) USING (user_id)
JOIN (SELECT user_id, cohort FROM (${signup_cohort})) USING (user_id)
LEFT JOIN (${activity_summary}) USING (user_id)
LEFT JOIN (${ratio_amount}) USING (user_id)
LEFT JOIN (${notification_count}) USING (user_id)
