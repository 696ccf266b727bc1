WITH merged AS MATERIALIZED $merge_new_lines
SELECT * FROM (WITH postings AS (SELECT * FROM merged) SELECT * FROM $running_balances)
