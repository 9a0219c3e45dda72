WITH scenarios (
    scenario, dated_before, loaded_before, completed_only, hour_mode, as_of, cutoff
) AS (
    SELECT 1, day, NULL::TIMESTAMP, false, 'boundary', day, day
    FROM (SELECT DATE '2019-02-15' AS day)
),
verdicts AS (
    SELECT
        rule_name,
        if(days IS NULL, churned = 1, days_since_last_transaction >= days) AS flagged,
        user_id NOT IN (SELECT user_id FROM (${dated_activity}) WHERE created_date >= '2019-02-15')
            AS gone
    FROM (
        VALUES ('personal', NULL), ('days_30', 30), ('days_60', 60), ('days_90', 90)
    ) rules (rule_name, days)
    LEFT JOIN (${scenario_churn}) ON last_action_date NOTNULL
)
SELECT
    rule_name,
    count(*) FILTER (flagged AND gone) AS true_positives,
    count(*) FILTER (flagged AND NOT gone) AS false_positives,
    count(*) FILTER (NOT flagged AND gone) AS false_negatives,
    count(*) FILTER (NOT flagged AND NOT gone) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM verdicts
GROUP BY rule_name
