-- Synergy of every teammate of hero 14, reported by partner.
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
), hres AS (
    SELECT h.id, h.localized_name,
           coalesce((m.radiant_win AND list_contains(m.r, h.id)) OR (NOT m.radiant_win AND list_contains(m.d, h.id)), false) AS win
    FROM m JOIN heroes h ON list_contains(m.r, h.id) OR list_contains(m.d, h.id)
), hr AS (
    SELECT id, localized_name,
           round(CAST(COUNT(*) FILTER (WHERE win) AS DOUBLE) * 100.0 / COUNT(*) * 100.0) / 100.0 AS rate
    FROM hres GROUP BY id, localized_name
), pt AS (
    SELECT id1, id2, COUNT(*) FILTER (WHERE win) AS wins, COUNT(*) AS total FROM pw GROUP BY id1, id2
), syn AS (
    SELECT pt.id1, pt.id2, h1.localized_name AS hero1, h2.localized_name AS hero2,
           round(CAST(pt.wins AS DOUBLE) * 100.0 / pt.total * 100.0) / 100.0 AS pair_win_rate,
           h1.rate AS hero1_win_rate, h2.rate AS hero2_win_rate,
           (h1.rate + h2.rate) / 2.0 AS expected_win_rate,
           pt.total
    FROM pt JOIN hr h1 ON h1.id = pt.id1 JOIN hr h2 ON h2.id = pt.id2
)
SELECT CASE WHEN id1 = 14 THEN id2 ELSE id1 END AS partner,
       CASE WHEN id1 = 14 THEN hero2 ELSE hero1 END AS partner_name,
       pair_win_rate,
       CASE WHEN id1 = 14 THEN hero1_win_rate ELSE hero2_win_rate END AS hero_win_rate,
       CASE WHEN id1 = 14 THEN hero2_win_rate ELSE hero1_win_rate END AS partner_win_rate,
       expected_win_rate, pair_win_rate - expected_win_rate AS synergy, total
FROM syn WHERE id1 = 14 OR id2 = 14
