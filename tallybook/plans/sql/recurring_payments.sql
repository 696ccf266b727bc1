WITH payments AS (
    SELECT ledger_id, payee, subject_code, posting_date, sum(amount)::BIGINT AS paid,
           posting_date - lag(posting_date)
               OVER (PARTITION BY ledger_id, payee, subject_code ORDER BY posting_date) AS gap
    FROM $described_postings
    WHERE payee IS NOT NULL AND amount > 0 AND digit = '5'
    GROUP BY ledger_id, payee, subject_code, posting_date
), runs AS (
    SELECT *, sum(if(gap BETWEEN 25 AND 35, 0, 1))
              OVER (PARTITION BY ledger_id, payee, subject_code ORDER BY posting_date) AS run
    FROM payments
)
SELECT ledger_id, payee, subject_code, min(posting_date) AS first_date, max(posting_date) AS last_date,
       count(*)::INTEGER AS payment_count, arg_min(paid, posting_date) AS first_amount,
       arg_max(paid, posting_date) AS last_amount, sum(paid)::BIGINT AS total
FROM runs
GROUP BY ledger_id, payee, subject_code, run
HAVING count(*) >= 4
