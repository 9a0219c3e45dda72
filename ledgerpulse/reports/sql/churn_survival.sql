WITH endings AS (
    SELECT
        plan,
        if(churned = 1, day_when_churned, DATE '2019-05-01' - created_date::DATE) AS duration_days,
        count(*) FILTER (churned = 1) AS churned_users,
        count(*) FILTER (churned = 0) AS censored_users
    FROM (${churners}) JOIN (SELECT user_id, plan FROM bank_users) USING (user_id)
    WHERE churned_date NOTNULL AND created_date < '2019-05-02' AND duration_days >= 0
    GROUP BY ALL
),
exposed AS (
    SELECT
        *,
        sum(churned_users + censored_users) OVER (PARTITION BY plan ORDER BY duration_days DESC)
            AS remaining
    FROM endings
)
SELECT
    plan, duration_days, remaining::BIGINT AS at_risk, churned_users, censored_users,
    product(1 - churned_users / remaining) OVER (PARTITION BY plan ORDER BY duration_days)
        AS survival
FROM exposed
