WITH signed AS (
    SELECT *, if(digit = '1', amount, -amount) AS item_amount,
           ((SELECT max(posting_date) FROM postings) - posting_date)::INTEGER AS age_days
    FROM $described_postings
    WHERE digit IN ('1', '2')
), netted AS (
    SELECT *,
           sum(greatest(item_amount, 0)) OVER (PARTITION BY ledger_id, subject_code ORDER BY posting_date, posting_no)
           - sum(greatest(-item_amount, 0)) OVER (PARTITION BY ledger_id, subject_code) AS unpaid
    FROM signed
)
SELECT ledger_id, posting_no, subject_code, item_amount, least(item_amount, unpaid)::BIGINT AS open_amount, age_days,
       CASE WHEN age_days > 90 THEN 'over 90' WHEN age_days > 60 THEN '61-90' WHEN age_days > 30 THEN '31-60'
            ELSE '0-30' END AS age_band
FROM netted
WHERE item_amount > 0 AND unpaid > 0
