-- Team ids missing from the roster and the matches they appear in.
WITH ids AS (
    SELECT DISTINCT match_id, unnest(list_distinct(list_concat(coalesce(radiant_team, []::INTEGER[]), coalesce(dire_team, []::INTEGER[])))) AS id
    FROM public_matches
)
SELECT id, COUNT(*) AS matches FROM ids
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM heroes)
GROUP BY id
