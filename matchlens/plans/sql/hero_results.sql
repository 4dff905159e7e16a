-- Each hero appearance labelled Win or Loss.
WITH m AS (
    SELECT match_id, radiant_win,
           list_distinct(coalesce(radiant_team, []::INTEGER[])) AS r,
           list_distinct(coalesce(dire_team, []::INTEGER[])) AS d
    FROM public_matches
)
SELECT m.match_id, h.id, h.localized_name,
       CASE WHEN (m.radiant_win AND list_contains(m.r, h.id)) OR (NOT m.radiant_win AND list_contains(m.d, h.id))
            THEN 'Win' ELSE 'Loss' END AS result
FROM m JOIN heroes h ON list_contains(m.r, h.id) OR list_contains(m.d, h.id)
