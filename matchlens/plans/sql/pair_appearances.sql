-- One row per stored match and teammate pair of roster heroes, id1 < id2.
WITH m AS (
    SELECT match_id, radiant_win,
           list_distinct(coalesce(radiant_team, []::INTEGER[])) AS r,
           list_distinct(coalesce(dire_team, []::INTEGER[])) AS d
    FROM public_matches
), e AS (
    SELECT match_id, 'r' AS side, unnest(r) AS x FROM m
    UNION ALL
    SELECT match_id, 'd' AS side, unnest(d) AS x FROM m
), pr AS (
    SELECT DISTINCT a.match_id, a.x AS id1, b.x AS id2
    FROM e a JOIN e b ON a.match_id = b.match_id AND a.side = b.side AND a.x < b.x
), pw AS (
    SELECT pr.match_id, pr.id1, pr.id2,
           coalesce((m.radiant_win AND list_contains(m.r, pr.id1)) OR (NOT m.radiant_win AND list_contains(m.d, pr.id1)), false) AS win
    FROM pr JOIN m USING (match_id)
    WHERE pr.id1 IN (SELECT id FROM heroes) AND pr.id2 IN (SELECT id FROM heroes)
)
SELECT match_id, id1, id2 FROM pw
