-- Scores the rows of `features`, which the enclosing statement defines, within each `population`.
WITH long AS (
    SELECT population, user_id, unnest([
        {name: 'fatigue', x: consecutive_notification::DOUBLE},
        {name: 'receptive', x: receptive_notif_in_hours::DOUBLE},
        {name: 'frequency', x: nb_trans_life_time::DOUBLE},
        {name: 'card', x: type_of_card::DOUBLE}
    ], recursive := true)
    FROM features
),
standardised AS (
    SELECT
        *,
        CASE WHEN x IS NULL THEN if(name = 'card', NULL, 0)
             WHEN count(x) OVER peers = 1 THEN NULL
             WHEN min(x) OVER peers = max(x) OVER peers THEN 0
             ELSE (x - avg(x) OVER peers) / stddev_samp(x) OVER peers END AS z
    FROM long
    WINDOW peers AS (PARTITION BY population, name)
),
summed AS (
    SELECT
        population, user_id,
        max(z) FILTER (name = 'fatigue') AS fatigue_z,
        max(z) FILTER (name = 'receptive') AS receptive_z,
        max(z) FILTER (name = 'frequency') AS frequency_z,
        max(z) FILTER (name = 'card') AS card_z,
        fatigue_z + receptive_z + frequency_z + card_z AS raw_score
    FROM standardised
    GROUP BY population, user_id
)
SELECT
    *,
    100 * ((raw_score - min(raw_score) OVER peers)
        / nullif(max(raw_score) OVER peers - min(raw_score) OVER peers, 0)) AS engagement_score
FROM summed
WINDOW peers AS (PARTITION BY population)
