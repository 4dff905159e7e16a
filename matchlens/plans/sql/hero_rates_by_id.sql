-- Rounded win percentage per roster hero id: round(q * 100) / 100 of the
-- double q = wins * 100 / total.
WITH m AS (
    SELECT match_id, radiant_win,
           list_distinct(coalesce(radiant_team, []::INTEGER[])) AS r,
           list_distinct(coalesce(dire_team, []::INTEGER[])) AS d
    FROM public_matches
), res AS (
    SELECT h.id,
           coalesce((m.radiant_win AND list_contains(m.r, h.id)) OR (NOT m.radiant_win AND list_contains(m.d, h.id)), false) AS win
    FROM m JOIN heroes h ON list_contains(m.r, h.id) OR list_contains(m.d, h.id)
)
SELECT id, round(CAST(COUNT(*) FILTER (WHERE win) AS DOUBLE) * 100.0 / COUNT(*) * 100.0) / 100.0 AS win_rate
FROM res GROUP BY id
