(WITH batch (number, day) AS (VALUES (1, DATE '2019-01-01')) FROM (${restated_headlines}))
UNION ALL
(WITH batch (number, day) AS (VALUES (2, DATE '2019-03-01')) FROM (${restated_headlines}))
UNION ALL
(WITH batch (number, day) AS (VALUES (3, NULL::DATE)) FROM (${restated_headlines}))
