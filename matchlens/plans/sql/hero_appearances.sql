-- One row per stored match and roster hero on either team.
WITH m AS (
    SELECT match_id,
           list_distinct(coalesce(radiant_team, []::INTEGER[])) AS r,
           list_distinct(coalesce(dire_team, []::INTEGER[])) AS d
    FROM public_matches
)
SELECT m.match_id, h.id, h.localized_name
FROM m JOIN heroes h ON list_contains(m.r, h.id) OR list_contains(m.d, h.id)
