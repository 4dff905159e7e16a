-- Null ids and ids held by more than one row, per roster snapshot.
SELECT snapshot_id, CAST(NULL AS INTEGER) AS id, 'null' AS reason, COUNT(*) AS rows
FROM hero_snapshots WHERE id IS NULL GROUP BY snapshot_id
UNION ALL
SELECT snapshot_id, id, 'repeated' AS reason, COUNT(*) AS rows
FROM hero_snapshots WHERE id IS NOT NULL GROUP BY snapshot_id, id HAVING COUNT(*) > 1
