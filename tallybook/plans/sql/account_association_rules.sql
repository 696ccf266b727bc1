WITH RECURSIVE items AS (
    SELECT * FROM (SELECT DISTINCT ledger_id, entry_no, subject_code FROM $described_postings)
    QUALIFY count(*) OVER (PARTITION BY ledger_id, entry_no) >= 3
), subsets AS (
    SELECT ledger_id, entry_no, [subject_code] AS codes FROM items
    UNION ALL
    SELECT ledger_id, entry_no, list_append(codes, subject_code)
    FROM subsets JOIN items USING (ledger_id, entry_no)
    WHERE subject_code > codes[-1]
), frequent AS (
    SELECT *
    FROM (SELECT codes, count(*) AS n, (SELECT count(DISTINCT (ledger_id, entry_no)) FROM items) AS baskets
          FROM subsets GROUP BY codes)
    WHERE n >= 5 AND n * 1000 >= baskets
)
SELECT array_to_string(a.codes, ',') AS antecedent, w.consequent, w.n AS basket_count, w.n / a.n AS confidence,
       w.n / a.n / (c.n / c.baskets) AS lift
FROM (SELECT *, unnest(codes) AS consequent FROM frequent) w
JOIN frequent a ON a.codes = list_filter(w.codes, lambda code: code <> w.consequent)
JOIN frequent c ON c.codes = [w.consequent]
WHERE 4 * w.n >= a.n
