-- Every unordered pair of roster rows.
SELECT a.id AS id1, b.id AS id2, a.localized_name AS hero1, b.localized_name AS hero2
FROM heroes a JOIN heroes b ON a.id < b.id
