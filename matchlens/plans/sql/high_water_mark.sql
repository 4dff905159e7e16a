-- The load cursor: the largest stored match_id, 0 for an empty table.
SELECT coalesce(max(match_id), 0) AS max_match_id FROM public_matches
