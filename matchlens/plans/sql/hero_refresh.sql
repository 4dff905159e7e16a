-- The roster after a refresh from the latest snapshot: the snapshot's rows
-- when no id is null or repeated, else the stored roster unchanged.
WITH s AS (
    SELECT * FROM hero_snapshots WHERE snapshot_id = (SELECT max(snapshot_id) FROM hero_snapshots)
), ok AS (
    SELECT count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) = count(DISTINCT id) AS valid FROM s
)
SELECT id, name, localized_name, primary_attr, attack_type FROM s WHERE (SELECT valid FROM ok)
UNION ALL
SELECT id, name, localized_name, primary_attr, attack_type FROM heroes WHERE NOT (SELECT valid FROM ok)
