-- Feed rows restating a stored match with other values, and which columns differ.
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
), d AS (
    SELECT f.response_id, f.position, f.match_id,
           [CASE WHEN f.radiant_win IS DISTINCT FROM s.radiant_win THEN 'radiant_win' END,
            CASE WHEN f.start_time IS DISTINCT FROM s.start_time THEN 'start_time' END,
            CASE WHEN f.duration IS DISTINCT FROM s.duration THEN 'duration' END,
            CASE WHEN f.lobby_type IS DISTINCT FROM s.lobby_type THEN 'lobby_type' END,
            CASE WHEN f.game_mode IS DISTINCT FROM s.game_mode THEN 'game_mode' END,
            CASE WHEN f.avg_rank_tier IS DISTINCT FROM s.avg_rank_tier THEN 'avg_rank_tier' END,
            CASE WHEN f.num_rank_tier IS DISTINCT FROM s.num_rank_tier THEN 'num_rank_tier' END,
            CASE WHEN f.radiant_team IS DISTINCT FROM s.radiant_team THEN 'radiant_team' END,
            CASE WHEN f.dire_team IS DISTINCT FROM s.dire_team THEN 'dire_team' END] AS flags
    FROM rr f JOIN public_matches s ON f.match_id = s.match_id
)
SELECT response_id, position, match_id, list_filter(flags, lambda x: x IS NOT NULL) AS changed
FROM d WHERE len(list_filter(flags, lambda x: x IS NOT NULL)) > 0
