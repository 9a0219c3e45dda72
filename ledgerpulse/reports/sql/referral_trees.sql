WITH RECURSIVE chains (user_id, inviters) AS (
    SELECT user_id, []::BIGINT[] FROM bank_users
    WHERE (referred_by IN (SELECT user_id FROM bank_users)) IS NOT TRUE
    UNION ALL
    SELECT invited.user_id, list_append(inviters, chains.user_id)
    FROM chains JOIN bank_users invited ON invited.referred_by = chains.user_id
),
offspring AS (
    SELECT user_id, count(*) AS users
    FROM (SELECT unnest(inviters) AS user_id FROM chains)
    GROUP BY ALL
)
SELECT
    user_id, coalesce(inviters[1], chains.user_id) AS root_user_id, len(inviters) AS chain_depth,
    if(inviters NOTNULL, coalesce(users, 0), NULL) AS nb_descendants
FROM bank_users LEFT JOIN chains USING (user_id) LEFT JOIN offspring USING (user_id)
