-- Ids added, removed or changed by the latest roster snapshot.
WITH s AS (
    SELECT id, name, localized_name, primary_attr, attack_type FROM hero_snapshots
    WHERE snapshot_id = (SELECT max(snapshot_id) FROM hero_snapshots) AND id IS NOT NULL
)
SELECT DISTINCT id, 'added' AS change FROM s WHERE id NOT IN (SELECT id FROM heroes)
UNION ALL
SELECT id, 'removed' AS change FROM heroes WHERE id NOT IN (SELECT id FROM s)
UNION ALL
SELECT DISTINCT s.id, 'changed' AS change FROM s JOIN heroes h ON s.id = h.id
WHERE s.name IS DISTINCT FROM h.name OR s.localized_name IS DISTINCT FROM h.localized_name
   OR s.primary_attr IS DISTINCT FROM h.primary_attr OR s.attack_type IS DISTINCT FROM h.attack_type
