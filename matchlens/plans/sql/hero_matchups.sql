-- Each roster hero against each roster opponent: a hero on one side only
-- faces every hero on the other side only; a null result is a loss.
WITH m AS (
    SELECT match_id, radiant_win,
           list_distinct(coalesce(radiant_team, []::INTEGER[])) AS r,
           list_distinct(coalesce(dire_team, []::INTEGER[])) AS d
    FROM public_matches
), f AS (
    SELECT match_id, radiant_win AS won, unnest(r) AS id, d AS theirs, r AS mine FROM m
    UNION ALL
    SELECT match_id, NOT radiant_win AS won, unnest(d) AS id, r AS theirs, d AS mine FROM m
), g AS (
    SELECT match_id, coalesce(won, false) AS win, id, unnest(theirs) AS opponent, mine, theirs FROM f
), o AS (
    SELECT * FROM g
    WHERE NOT list_contains(theirs, id) AND NOT list_contains(mine, opponent)
      AND id IN (SELECT id FROM heroes) AND opponent IN (SELECT id FROM heroes)
)
SELECT id, opponent, COUNT(*) FILTER (WHERE win) AS wins, COUNT(*) AS total,
       round(CAST(COUNT(*) FILTER (WHERE win) AS DOUBLE) * 100.0 / COUNT(*) * 100.0) / 100.0 AS win_rate
FROM o GROUP BY id, opponent
