-- Wins, losses and matches per roster hero id; a null result is a loss.
WITH m AS (
    SELECT match_id, radiant_win,
           list_distinct(coalesce(radiant_team, []::INTEGER[])) AS r,
           list_distinct(coalesce(dire_team, []::INTEGER[])) AS d
    FROM public_matches
), res AS (
    SELECT h.id, h.localized_name,
           coalesce((m.radiant_win AND list_contains(m.r, h.id)) OR (NOT m.radiant_win AND list_contains(m.d, h.id)), false) AS win
    FROM m JOIN heroes h ON list_contains(m.r, h.id) OR list_contains(m.d, h.id)
)
SELECT id, localized_name,
       COUNT(*) FILTER (WHERE win) AS wins,
       COUNT(*) FILTER (WHERE NOT win) AS losses,
       COUNT(*) AS total
FROM res GROUP BY id, localized_name
