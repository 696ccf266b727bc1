WITH figures AS (
    SELECT ledger_id, year_month, month_start, subject_code, if(digit = '4', 'income', 'expense') AS section,
           sum(if(digit = '4', -amount, amount))::BIGINT AS amount
    FROM $described_postings
    WHERE digit IN ('4', '5')
    GROUP BY ALL
)
SELECT f.ledger_id, f.year_month, f.subject_code, f.section, f.amount,
       (sum(f.amount) OVER (PARTITION BY f.ledger_id, f.subject_code, year(f.month_start)
                            ORDER BY f.month_start))::BIGINT AS year_to_date,
       o.amount AS prior_year,
       f.amount / nullif(sum(f.amount) OVER (PARTITION BY f.ledger_id, f.year_month, f.section), 0) AS section_share
FROM figures f
LEFT JOIN figures o ON o.ledger_id = f.ledger_id AND o.subject_code = f.subject_code
                   AND o.month_start + INTERVAL 12 MONTH = f.month_start
