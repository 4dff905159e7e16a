-- Null, repeated and already stored keys among qualifying feed rows.
WITH r AS (
    SELECT DISTINCT response_id, body FROM feed_responses
    WHERE json_valid(body) AND json_type(body, '$.rows') = 'ARRAY'
), e AS (
    SELECT response_id,
           unnest(json_extract(body, '$.rows[*]')) AS m,
           unnest(range(CAST(json_array_length(body, '$.rows') AS BIGINT))) AS p
    FROM r
), rr AS (
    SELECT response_id,
           CAST(p AS INTEGER) AS position,
           TRY_CAST(json_extract_string(m, '$.match_id') AS BIGINT) AS match_id,
           TRY_CAST(json_extract_string(m, '$.radiant_win') AS BOOLEAN) AS radiant_win,
           TRY_CAST(json_extract_string(m, '$.start_time') AS INTEGER) AS start_time,
           TRY_CAST(json_extract_string(m, '$.duration') AS INTEGER) AS duration,
           TRY_CAST(json_extract_string(m, '$.lobby_type') AS INTEGER) AS lobby_type,
           TRY_CAST(json_extract_string(m, '$.game_mode') AS INTEGER) AS game_mode,
           TRY_CAST(json_extract_string(m, '$.avg_rank_tier') AS DOUBLE) AS avg_rank_tier,
           TRY_CAST(json_extract_string(m, '$.num_rank_tier') AS INTEGER) AS num_rank_tier,
           TRY_CAST(json_extract(m, '$.radiant_team') AS INTEGER[]) AS radiant_team,
           TRY_CAST(json_extract(m, '$.dire_team') AS INTEGER[]) AS dire_team
    FROM e
), q AS (SELECT * FROM rr WHERE coalesce(lobby_type = 7 AND game_mode = 22, false)), c AS (SELECT match_id, count(*) AS rows FROM q GROUP BY match_id)
SELECT match_id, 'null' AS reason, rows FROM c WHERE match_id IS NULL
UNION ALL
SELECT match_id, 'repeated' AS reason, rows FROM c WHERE match_id IS NOT NULL AND rows > 1
UNION ALL
SELECT match_id, 'stored' AS reason, rows FROM c WHERE match_id IN (SELECT match_id FROM public_matches)
