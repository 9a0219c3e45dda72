-- The known users' events, counted per user and instant, with what came before. Notifications are
-- left out, if at all, after the counting, so the views in one query share its scans and shuffles.
-- An ordinary user's events are shuffled once and sorted in one window. Each hour of a large account
-- is sorted alone, and only the hours' first and last instants meet in one window, so no task holds
-- all of it.
WITH events AS (SELECT * FROM (${timeline}) WHERE user_id IS NOT NULL),
large AS (
    SELECT user_id AS large_id, count(*) AS large_rows
    FROM events
    GROUP BY user_id
    HAVING count(*) > ${large_account_rows}
),
marked AS (SELECT /*+ BROADCAST(large) */ * FROM events LEFT JOIN large ON user_id = large_id),
ordinary AS (
    SELECT user_id, created_date, ${instant_counts} AS here
    FROM (SELECT * FROM marked WHERE large_rows IS NULL DISTRIBUTE BY user_id)
    GROUP BY user_id, created_date
    HAVING here.actions > 0 OR ${with_notifications}
),
counted AS (
    SELECT user_id, created_date, ${instant_counts} AS here
    FROM marked
    WHERE large_rows IS NOT NULL
    GROUP BY user_id, created_date
    HAVING here.actions > 0 OR ${with_notifications}
),
hourly AS (
    SELECT *, lag(here) OVER same_hour AS inside, lead(true) OVER same_hour IS NULL AS closes
    FROM counted
    WINDOW same_hour AS (
        PARTITION BY user_id, to_date(created_date), hour(created_date) ORDER BY created_date
    )
),
edges AS (
    SELECT *, lag(here) OVER (PARTITION BY user_id ORDER BY created_date) AS across
    FROM hourly
    WHERE inside IS NULL OR closes
),
linked (user_id, here, before) AS (
    SELECT user_id, here, lag(here) OVER (PARTITION BY user_id ORDER BY created_date) FROM ordinary
    UNION ALL
    SELECT user_id, here, inside FROM hourly WHERE inside IS NOT NULL
    UNION ALL
    SELECT user_id, here, across FROM edges WHERE inside IS NULL
)
SELECT
    user_id,
    here.*,
    lone.notifications = 1 AS after_notification,
    datediff(here.time, lone.time) * 24L + hour(here.time) - hour(lone.time) AS gap_hours
-- An instant of several events precedes nothing.
FROM (
    SELECT
        *,
        if(before.actions + if(${with_notifications}, before.notifications, 0) = 1, before, NULL)
            AS lone
    FROM linked
)
