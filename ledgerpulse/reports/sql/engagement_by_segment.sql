WITH segmented AS (
    SELECT
        engagement_score,
        unnest(map_entries(MAP {
            'country': country, 'generation': generation, 'cohort': cohort::VARCHAR,
            'user_settings_crypto_unlocked': user_settings_crypto_unlocked::VARCHAR,
            'devices_type': devices_type,
            'num_contacts': (['none', 'few', 'many'])[
                1 + (num_contacts > 0)::INT + (num_contacts > 10)::INT
            ],
            'ratio_international': (['home', 'mixed', 'abroad'])[
                1 + (ratio_international > 0)::INT + (ratio_international > 0.5)::INT
            ]
        })) AS entry
    FROM (${engagement_score_by_user})
    WHERE engagement_score NOTNULL
)
SELECT
    entry.key AS dimension, entry.value AS segment, count(*) AS nb_users,
    avg(engagement_score) AS avg_score, median(engagement_score) AS median_score
FROM segmented
GROUP BY ALL
