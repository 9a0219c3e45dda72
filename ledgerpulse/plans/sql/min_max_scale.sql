SELECT user_id, raw_score, engagement_score FROM (${scored_users})
