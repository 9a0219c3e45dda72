SELECT
    user_id,
    count(DISTINCT ea_merchant_country) FILTER (is_international = 1) AS nb_international_country
FROM (${tag_cross_border})
GROUP BY ALL
