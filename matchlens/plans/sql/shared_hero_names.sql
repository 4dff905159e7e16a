-- Display names held by two or more roster rows, with their sorted ids.
SELECT localized_name, list_sort(list(id)) AS ids
FROM heroes WHERE localized_name IS NOT NULL
GROUP BY localized_name HAVING COUNT(*) > 1
