-- No chain needs more links than its ledger has codes.
WITH RECURSIVE links AS (
    SELECT DISTINCT ledger_id, from_code, to_code, posting_date FROM $leg_links
), sizes AS (
    SELECT ledger_id, count(DISTINCT to_code) AS codes FROM links GROUP BY ALL
), chains AS (
    SELECT ledger_id, from_code AS source_code, to_code AS reached_code, min(posting_date) AS arrived, 1 AS steps
    FROM links
    WHERE from_code LIKE '4%'
    GROUP BY ledger_id, from_code, to_code
    UNION ALL
    SELECT c.ledger_id, source_code, to_code, min(posting_date), steps + 1
    FROM chains c
    JOIN links l ON l.ledger_id = c.ledger_id AND l.from_code = c.reached_code AND l.posting_date >= c.arrived
    JOIN sizes s ON s.ledger_id = c.ledger_id AND c.steps < s.codes
    GROUP BY c.ledger_id, source_code, to_code, steps
)
SELECT ledger_id, source_code, reached_code, min(arrived) AS first_date, min(steps) AS fewest_links
FROM chains
WHERE reached_code <> source_code
GROUP BY ALL
