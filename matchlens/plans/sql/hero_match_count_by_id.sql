-- Matches per roster hero id.
WITH m AS (
    SELECT match_id,
           list_distinct(coalesce(radiant_team, []::INTEGER[])) AS r,
           list_distinct(coalesce(dire_team, []::INTEGER[])) AS d
    FROM public_matches
)
SELECT h.id, h.localized_name, COUNT(*) AS matches
FROM m JOIN heroes h ON list_contains(m.r, h.id) OR list_contains(m.d, h.id)
GROUP BY h.id, h.localized_name
