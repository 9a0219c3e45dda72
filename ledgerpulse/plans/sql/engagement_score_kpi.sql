SELECT
    user_id, consecutive_notification, receptive_notif_in_hours, life_time_in_days, type_of_card,
    nb_transactions, nb_trans_life_time, nb_international_country
FROM (${notification_fatigue})
LEFT JOIN (${notification_receptiveness}) USING (user_id)
LEFT JOIN (${plan_score}) USING (user_id)
LEFT JOIN (${transaction_frequency}) USING (user_id)
LEFT JOIN (${foreign_country_count}) USING (user_id)
