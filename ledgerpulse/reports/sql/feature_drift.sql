WITH baseline AS (WITH snapshot AS (SELECT DATE '2019-01-01') FROM (${feature_snapshot})),
later AS (
    (WITH snapshot AS (SELECT DATE '2019-02-01') FROM (${feature_snapshot}))
    UNION ALL (WITH snapshot AS (SELECT DATE '2019-03-01') FROM (${feature_snapshot}))
    UNION ALL (WITH snapshot AS (SELECT DATE '2019-04-01') FROM (${feature_snapshot}))
    UNION ALL (WITH snapshot AS (SELECT DATE '2019-05-01') FROM (${feature_snapshot}))
    UNION ALL (WITH snapshot AS (SELECT DATE '2019-06-01') FROM (${feature_snapshot}))
),
grid AS (
    SELECT month::DATE AS day, unnest([
        'consecutive_notification', 'receptive_notif_in_hours', 'life_time_in_days', 'type_of_card',
        'nb_transactions', 'nb_trans_life_time', 'nb_international_country'
    ]) AS feature
    FROM generate_series(DATE '2019-02-01', DATE '2019-06-01', INTERVAL 1 MONTH) months (month)
),
sides AS (
    SELECT day, feature, x, true AS is_new FROM later
    UNION ALL SELECT grid.day, feature, x, false FROM grid JOIN baseline USING (feature)
),
shares AS (
    SELECT
        *,
        count(x) FILTER (is_new) OVER upto / nullif(count(x) FILTER (is_new) OVER whole, 0)
        - count(x) FILTER (NOT is_new) OVER upto
            / nullif(count(x) FILTER (NOT is_new) OVER whole, 0) AS difference
    FROM sides
    WINDOW whole AS (PARTITION BY day, feature), upto AS (PARTITION BY day, feature ORDER BY x)
)
SELECT
    day AS snapshot_date, feature,
    count(x) FILTER (is_new) AS nb_values,
    avg((x IS NULL)::INT) FILTER (is_new) AS null_share,
    avg((x IS NULL)::INT) FILTER (NOT is_new) AS baseline_null_share,
    (avg(x) FILTER (is_new) - avg(x) FILTER (NOT is_new))
        / nullif(stddev_samp(x) FILTER (NOT is_new), 0) AS mean_shift,
    max(abs(difference)) AS ks_distance
FROM grid LEFT JOIN shares USING (day, feature)
GROUP BY day, feature
