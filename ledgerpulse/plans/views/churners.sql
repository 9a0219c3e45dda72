-- Sorted by length, nulls first, a user's equal gaps fill `copies` places up to `last_place`.
WITH gaps AS (
    SELECT
        user_id,
        gap_hours,
        sum(actions) AS copies,
        sum(sum(actions)) OVER (PARTITION BY user_id ORDER BY gap_hours) AS last_place,
        sum(sum(actions)) OVER (PARTITION BY user_id) AS places
    FROM (${action_instants})
    GROUP BY user_id, gap_hours
),
cadence AS (
    SELECT
        user_id,
        zeroifnull(
            min_by(gap_hours, last_place)
                FILTER (WHERE places >= 4 AND last_place * 5 >= places * 4)
        ) / 24 AS long_gap,
        sum(gap_hours * copies) / sum(nvl2(gap_hours, copies, NULL)) / 24 AS mean_gap
    FROM gaps
    GROUP BY ALL
),
dated AS (
    SELECT
        user_id,
        long_gap AS _80th_percentile,
        mean_gap AS avg_day_between_transaction,
        created_date,
        last_action_date,
        cohort,
        last_action_date + int(round(nvl2(mean_gap, greatest(long_gap, mean_gap), NULL)))
            AS churned_date
    FROM cadence
    LEFT JOIN ${models}.user_dash USING (user_id)
    LEFT JOIN (SELECT user_id, created_date FROM ${sources}.bank_users) USING (user_id)
    UNION ALL
    -- Actions without a user share one row, and have no gaps.
    SELECT NULL, 0, NULL, NULL, NULL, NULL, NULL
    WHERE EXISTS (SELECT * FROM (${timeline}) WHERE user_id IS NULL AND NOT is_notification)
),
judged AS (
    SELECT
        *,
        bigint(datediff(${as_of}, last_action_date)) AS days_since_last_transaction,
        churned_date <= ${cutoff} AS in_time,
        bigint(datediff(churned_date, created_date)) AS days,
        (year(churned_date) - year(created_date)) * 12L + month(churned_date) - month(created_date)
            AS months,
        decode(in_time, true, months, NULL, 0) AS month_when_churned,
        CASE WHEN days = 0 THEN 1 WHEN in_time THEN days END AS day_when_churned,
        nvl2(day_when_churned, 1L, 0L) AS churned
    FROM dated
)
SELECT ${churn_columns} FROM judged
