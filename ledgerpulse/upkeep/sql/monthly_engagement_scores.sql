WITH scenarios (
    scenario, dated_before, loaded_before, completed_only, hour_mode, as_of, cutoff
) AS (
    SELECT day::DATE, day, NULL::TIMESTAMP, false, 'boundary', day::DATE, day::DATE
    FROM generate_series(DATE '2019-01-01', DATE '2019-06-01', INTERVAL 1 MONTH) months (day)
),
events AS (${scenario_events}),
instants AS (
    SELECT
        scenario, user_id, created_date,
        lag(if(count(*) = 1 AND count(reason) = 1, created_date, NULL))
            OVER (PARTITION BY scenario, user_id ORDER BY created_date) AS notified_at
    FROM events
    GROUP BY scenario, user_id, created_date
),
reactions AS (
    SELECT
        scenario, user_id,
        count(notified_at) FILTER (reason NOTNULL) AS pairs,
        sum(date_diff('hour', notified_at, created_date)) FILTER (transactions_type NOTNULL)
            / count(notified_at) FILTER (transactions_type NOTNULL) AS response
    FROM events LEFT JOIN instants USING (scenario, user_id, created_date)
    GROUP BY ALL
),
features AS (
    SELECT
        scenario AS population, user_id,
        ([5, 1, 0, -2, -5])[least(pairs, 4) + 1] AS consecutive_notification,
        avg_day_between_transaction * 24 - response AS d,
        if(abs(d) <= 24, 1, sign(d) * if(abs(d) <= 168, 3, 5)) AS receptive_notif_in_hours,
        round(nb_completed * 100 / nullif(last_action_date - signup_day, 0)) / 100
            AS nb_trans_life_time,
        if(signup_day NOTNULL, type_of_card, NULL) AS type_of_card
    FROM reactions
    LEFT JOIN (${scenario_churn}) USING (scenario, user_id)
    LEFT JOIN (${plan_score}) USING (user_id)
),
scores AS (
    SELECT population AS snapshot_date, user_id, engagement_score
    FROM (${scored_population})
    WHERE engagement_score NOTNULL
)
SELECT scores.*, earlier.engagement_score AS previous_score
FROM scores
LEFT JOIN scores earlier
    ON earlier.user_id = scores.user_id
    AND earlier.snapshot_date + INTERVAL 1 MONTH = scores.snapshot_date
