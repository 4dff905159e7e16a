-- Stored matches with hero 14 on a team, its sides and whether it won.
WITH f AS (
    SELECT match_id, radiant_win,
           coalesce(list_contains(list_filter(radiant_team, lambda x: x IS NOT NULL), 14), false) AS on_radiant,
           coalesce(list_contains(list_filter(dire_team, lambda x: x IS NOT NULL), 14), false) AS on_dire
    FROM public_matches
)
SELECT match_id, on_radiant, on_dire,
       coalesce((radiant_win AND on_radiant) OR (NOT radiant_win AND on_dire), false) AS won
FROM f WHERE on_radiant OR on_dire
