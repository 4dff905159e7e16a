-- Both tables exist already, so creating them where absent changes nothing.
SELECT 'public_matches' AS "table", count(*) AS row_count, 10 AS columns FROM public_matches
UNION ALL
SELECT 'heroes' AS "table", count(*) AS row_count, 5 AS columns FROM heroes
