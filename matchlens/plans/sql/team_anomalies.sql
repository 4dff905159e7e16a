-- Matches whose teams are null, hold nulls or repeats, share an id, hold an
-- id the roster lacks, or do not have five entries.
WITH f AS (
    SELECT match_id,
           radiant_team IS NULL OR dire_team IS NULL AS null_team,
           coalesce(list_count(radiant_team) < len(radiant_team), false)
             OR coalesce(list_count(dire_team) < len(dire_team), false) AS null_element,
           coalesce(list_count(radiant_team) > len(list_distinct(radiant_team)), false)
             OR coalesce(list_count(dire_team) > len(list_distinct(dire_team)), false) AS repeated_id,
           coalesce(len(list_intersect(list_distinct(radiant_team), list_distinct(dire_team))) > 0, false) AS both_sides,
           EXISTS (
               SELECT 1 FROM (SELECT unnest(list_concat(coalesce(radiant_team, []::INTEGER[]), coalesce(dire_team, []::INTEGER[]))) AS x) u
               WHERE u.x IS NOT NULL AND u.x NOT IN (SELECT id FROM heroes)
           ) AS unknown_id,
           coalesce(len(radiant_team) <> 5, false) OR coalesce(len(dire_team) <> 5, false) AS odd_size
    FROM public_matches
)
SELECT * FROM f
WHERE null_team OR null_element OR repeated_id OR both_sides OR unknown_id OR odd_size
