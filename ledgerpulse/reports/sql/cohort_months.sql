SELECT
    cohort,
    unnest(range(date_diff('month', cohort, DATE '2019-05-16') + 1)) AS month_number,
    count(*) AS cohort_size
FROM (${signup_cohort})
WHERE cohort NOTNULL
GROUP BY cohort
