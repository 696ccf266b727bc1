-- Every calendar month from a ledger's first to its last month with postings.
SELECT ledger_id, month_start::DATE AS month_start, strftime(month_start, '%Y-%m') AS year_month
FROM (
    SELECT ledger_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM $described_postings
    GROUP BY ledger_id
)
