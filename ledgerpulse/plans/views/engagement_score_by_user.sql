-- Three of the four features have a handful of values, so users are of a few hundred kinds at most.
-- Within a kind the score rises with the fourth. One pass over the users thus gives the features'
-- moments and the lowest and highest score.
WITH kinds AS (
    SELECT
        consecutive_notification,
        receptive_notif_in_hours,
        type_of_card,
        nb_trans_life_time IS NULL AS has_no_frequency,
        array(min(nb_trans_life_time), max(nb_trans_life_time)) AS frequency_range,
        ${feature_sums}
    FROM ${models}.engagement_score_kpi
    GROUP BY ALL
),
extremes AS (
    SELECT *, explode(frequency_range) AS nb_trans_life_time
    FROM (SELECT *, struct(${feature_moments}) AS moments FROM kinds)
),
population AS (
    SELECT
        any_value(moments) AS moments, min(${raw_score}) AS lowest, max(${raw_score}) AS highest
    FROM extremes
),
placed AS (
    SELECT *, (SELECT struct(*) FROM population) AS peers FROM ${models}.engagement_score_kpi
)
SELECT
    user_id,
    try_divide(${raw_score} - lowest, highest - lowest) * 100 AS engagement_score,
    ${segment_columns}
FROM (SELECT *, peers.* FROM placed)
LEFT JOIN ${models}.user_dash USING (user_id)
