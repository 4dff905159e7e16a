-- Appearances per display name: a roster hero appears once in a match when
-- its id is in either team's set of non-null ids.
WITH m AS (
    SELECT match_id,
           list_distinct(coalesce(radiant_team, []::INTEGER[])) AS r,
           list_distinct(coalesce(dire_team, []::INTEGER[])) AS d
    FROM public_matches
)
SELECT h.localized_name, COUNT(*) AS Count
FROM m JOIN heroes h ON list_contains(m.r, h.id) OR list_contains(m.d, h.id)
GROUP BY h.localized_name
