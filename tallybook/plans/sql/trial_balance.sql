WITH p AS $described_postings
SELECT *, (sum(closing) OVER (PARTITION BY ledger_id, posting_year))::BIGINT AS out_of_balance
FROM (
    SELECT y.ledger_id, y.posting_year, subject_code,
           sum(if(p.posting_year < y.posting_year, amount, 0))::BIGINT AS opening,
           sum(if(p.posting_year = y.posting_year, greatest(amount, 0), 0))::BIGINT AS debits,
           sum(if(p.posting_year = y.posting_year, greatest(-amount, 0), 0))::BIGINT AS credits,
           sum(amount)::BIGINT AS closing
    FROM (SELECT DISTINCT ledger_id, posting_year FROM p) y
    JOIN p ON p.ledger_id = y.ledger_id AND p.posting_year <= y.posting_year
    GROUP BY ALL
)
