-- Win rate of each hero under its roster entry at the start of the match: the latest snapshot up to then that has exactly one for it.
WITH times AS (
    SELECT snapshot_id, MIN(fetched_at) AS first_fetched FROM hero_snapshots GROUP BY snapshot_id
), entries AS (
    SELECT DISTINCT snapshot_id, id, name, localized_name, primary_attr, attack_type FROM hero_snapshots WHERE id IS NOT NULL
), clear AS (
    SELECT *, epoch_us(first_fetched) AS us FROM entries JOIN times USING (snapshot_id)
    QUALIFY COUNT(*) OVER (PARTITION BY snapshot_id, id) = 1
), m AS (
    SELECT match_id, radiant_win, start_time,
           list_distinct(coalesce(radiant_team, []::INTEGER[])) AS r,
           list_distinct(coalesce(dire_team, []::INTEGER[])) AS d
    FROM public_matches WHERE start_time IS NOT NULL
), played AS (
    SELECT match_id, start_time, id, coalesce((radiant_win AND list_contains(r, id)) OR (NOT radiant_win AND list_contains(d, id)), false) AS win
    FROM (SELECT *, unnest(list_distinct(r || d)) AS id FROM m)
), found AS (
    SELECT match_id, win, c.* FROM played JOIN clear c ON c.id = played.id AND c.us <= CAST(start_time AS BIGINT) * 1000000
    QUALIFY row_number() OVER (PARTITION BY match_id, c.id ORDER BY c.us DESC, c.snapshot_id DESC) = 1
)
SELECT id, name, localized_name, primary_attr, attack_type, COUNT(*) FILTER (WHERE win) AS wins, COUNT(*) AS total,
       round(CAST(COUNT(*) FILTER (WHERE win) AS DOUBLE) * 100.0 / COUNT(*) * 100.0) / 100.0 AS win_rate
FROM found GROUP BY ALL
