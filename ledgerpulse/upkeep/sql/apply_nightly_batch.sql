WITH batch (number, day) AS (VALUES (1, NULL::DATE)) FROM (${restated_headlines})
