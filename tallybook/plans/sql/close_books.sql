-- The processed uploads take the place of the postings in the sheet and the close.
WITH postings AS MATERIALIZED $processed_uploads,
processed AS (
    SELECT ledger_id, year_month, count(*) AS processed_rows, count(*) - count(subject) AS unnamed_rows
    FROM $described_postings
    GROUP BY ALL
), carried AS (
    SELECT ledger_id, strftime(posting_date - 1, '%Y-%m') AS year_month, count(*) AS n, sum(amount) AS total
    FROM $month_end_close
    WHERE is_carryover
    GROUP BY ALL
)
SELECT * EXCLUDE (n, total), coalesce(n, 0) AS carried_rows, coalesce(total, 0)::BIGINT AS carried_amount
FROM processed JOIN $running_balances r USING (ledger_id, year_month) LEFT JOIN carried USING (ledger_id, year_month)
