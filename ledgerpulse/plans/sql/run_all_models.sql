SELECT
    score.user_id, global_amount, dash.nb_transactions, notif_count, churned_date, churned,
    consecutive_notification, receptive_notif_in_hours, engagement_score
FROM (${scored_users}) score
LEFT JOIN (${ratio_amount}) spend ON spend.user_id IS NOT DISTINCT FROM score.user_id
LEFT JOIN (${user_dash}) dash ON dash.user_id IS NOT DISTINCT FROM score.user_id
LEFT JOIN (${churners}) churn ON churn.user_id IS NOT DISTINCT FROM score.user_id
LEFT JOIN (${engagement_score_kpi}) kpi ON kpi.user_id IS NOT DISTINCT FROM score.user_id
