WITH centred AS (
    SELECT ledger_id, posting_no, subject_code, amount,
           median(amount) OVER (PARTITION BY ledger_id, subject_code) AS median_amount
    FROM postings
    WHERE amount > 0 AND subject_code LIKE '5%'
    QUALIFY count(*) OVER (PARTITION BY ledger_id, subject_code) >= 10
), spread AS (
    SELECT *, median(abs(amount - median_amount)) OVER (PARTITION BY ledger_id, subject_code) AS median_deviation
    FROM centred
)
SELECT *, (amount - median_amount) / median_deviation AS score
FROM spread
WHERE median_deviation > 0 AND amount - median_amount > 10 * median_deviation
