SELECT * EXCLUDE (engagement_score) FROM (${scored_users}) WHERE user_id NOTNULL
