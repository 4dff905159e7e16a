-- Each snapshot in order: accepted when it has no null or repeated id; the
-- roster size afterwards is that of the last accepted snapshot so far.
WITH v AS (
    SELECT snapshot_id, count(*) AS n,
           count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) = count(DISTINCT id) AS accepted
    FROM hero_snapshots GROUP BY snapshot_id
)
SELECT a.snapshot_id, a.accepted,
       coalesce((SELECT b.n FROM v b WHERE b.accepted AND b.snapshot_id <= a.snapshot_id
                 ORDER BY b.snapshot_id DESC LIMIT 1),
                (SELECT count(*) FROM heroes)) AS heroes
FROM v a
