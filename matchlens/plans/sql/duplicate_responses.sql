-- Response ids landed more than once, and whether all copies are equal.
SELECT response_id, count(*) AS copies,
       count(DISTINCT (landed_at, after_id, page_size, body)) = 1 AS identical
FROM feed_responses GROUP BY response_id HAVING count(*) > 1
