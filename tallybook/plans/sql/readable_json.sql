-- The flat and nested chart files that are exactly one JSON object. DuckDB itself would also accept
-- trailing commas, NaN and Infinity.
SELECT *
FROM (SELECT 'flat' AS shape, * FROM chart_files UNION ALL BY NAME SELECT 'nested' AS shape, * FROM category_files)
WHERE CASE WHEN json_valid(json_text) THEN json_type(json_text) = 'OBJECT' END
  AND NOT regexp_matches(regexp_replace(json_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
