SELECT spend.*, nb_international_country
FROM (${ratio_amount}) spend
JOIN (${foreign_country_count}) countries ON countries.user_id IS NOT DISTINCT FROM spend.user_id
