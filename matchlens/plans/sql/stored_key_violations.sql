-- Null and repeated match ids in the stored match table.
SELECT CAST(NULL AS BIGINT) AS match_id, 'null' AS reason, COUNT(*) AS rows
FROM public_matches WHERE match_id IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT match_id, 'repeated' AS reason, COUNT(*) AS rows
FROM public_matches WHERE match_id IS NOT NULL GROUP BY match_id HAVING COUNT(*) > 1
