WITH names (feature) AS (
    VALUES ('consecutive_notification'), ('receptive_notif_in_hours'), ('life_time_in_days'),
           ('type_of_card'), ('nb_transactions'), ('nb_trans_life_time'),
           ('nb_international_country')
),
long AS (
    FROM (
        SELECT true AS present, COLUMNS(* EXCLUDE (user_id))::DOUBLE FROM (${engagement_score_kpi})
    )
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (present))))
)
SELECT
    feature, count(x) AS nb_values, count(present) - count(x) AS nb_nulls, avg(x) AS mean_value,
    stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
FROM names LEFT JOIN long USING (feature)
GROUP BY ALL
