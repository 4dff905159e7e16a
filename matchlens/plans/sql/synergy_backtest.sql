-- Synergy of pairs with more than 100 matches before August 2024, and how often the side it favours won from then on.
WITH m AS (
    SELECT match_id, radiant_win, start_time,
           list_distinct(coalesce(radiant_team, []::INTEGER[])) AS r,
           list_distinct(coalesce(dire_team, []::INTEGER[])) AS d
    FROM public_matches
), e AS (
    SELECT match_id, 1 AS side, unnest(r) AS x FROM m
    UNION ALL
    SELECT match_id, -1 AS side, unnest(d) AS x FROM m
), p AS (
    SELECT a.match_id, a.side, a.x AS id1, b.x AS id2
    FROM e a JOIN e b ON a.match_id = b.match_id AND a.side = b.side AND a.x < b.x
), past AS (
    SELECT * FROM m WHERE start_time < 1722470400
), pt AS (
    SELECT id1, id2, COUNT(*) AS total,
           COUNT(*) FILTER (WHERE (radiant_win AND list_contains(r, id1)) OR (NOT radiant_win AND list_contains(d, id1))) AS wins
    FROM (SELECT DISTINCT match_id, id1, id2 FROM p) JOIN past USING (match_id)
    WHERE id1 IN (SELECT id FROM heroes) AND id2 IN (SELECT id FROM heroes)
    GROUP BY id1, id2 HAVING COUNT(*) > 100
), hr AS (
    SELECT h.id, round(CAST(COUNT(*) FILTER (WHERE (radiant_win AND list_contains(r, h.id)) OR (NOT radiant_win AND list_contains(d, h.id))) AS DOUBLE) * 100.0 / COUNT(*) * 100.0) / 100.0 AS rate
    FROM past JOIN heroes h ON list_contains(r, h.id) OR list_contains(d, h.id) GROUP BY h.id
), syn AS (
    SELECT id1, id2, round(CAST(wins AS DOUBLE) * 100.0 / total * 100.0) / 100.0 - (a.rate + b.rate) / 2.0 AS synergy
    FROM pt JOIN hr a ON a.id = id1 JOIN hr b ON b.id = id2
), gaps AS (
    SELECT match_id, radiant_win, round(SUM(side * synergy), 3) AS gap
    FROM p JOIN syn USING (id1, id2) JOIN m USING (match_id)
    WHERE start_time >= 1722470400 AND radiant_win IS NOT NULL
    GROUP BY match_id, radiant_win
), bands AS (
    SELECT CAST(floor(abs(gap)) AS INTEGER) AS band, COUNT(*) AS matches, COUNT(*) FILTER (WHERE (gap > 0) = radiant_win) AS favoured_wins
    FROM gaps WHERE gap <> 0 GROUP BY 1
)
SELECT *, round(CAST(favoured_wins AS DOUBLE) * 100.0 / matches * 100.0) / 100.0 AS win_rate FROM bands
