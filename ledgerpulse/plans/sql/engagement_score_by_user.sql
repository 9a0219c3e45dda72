SELECT
    user_id, engagement_score, country, generation, cohort, user_settings_crypto_unlocked,
    num_contacts, devices_type, ratio_international
FROM (${scored_users}) LEFT JOIN (${user_dash}) USING (user_id)
