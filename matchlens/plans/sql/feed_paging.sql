-- Keyset pages of 100,000 distinct qualifying keys above the stored maximum.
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
), k AS (
    SELECT DISTINCT match_id FROM rr
    WHERE coalesce(lobby_type = 7 AND game_mode = 22, false) AND match_id > (SELECT coalesce(max(match_id), 0) FROM public_matches)
), n AS (SELECT match_id, row_number() OVER (ORDER BY match_id) AS pos FROM k)
SELECT CAST((pos - 1) // 100000 + 1 AS INTEGER) AS page_no, min(match_id) AS first_id, max(match_id) AS last_id,
       count(*) AS matches
FROM n GROUP BY 1 ORDER BY 1
