SELECT * EXCLUDE (cash_change), cash_change - operating - investing - financing AS unexplained, cash_change,
       (sum(cash_change) OVER (PARTITION BY ledger_id ORDER BY year_month))::BIGINT AS closing_cash
FROM (
    SELECT ledger_id, year_month, sum(if(digit IN ('4', '5'), -amount, 0))::BIGINT AS operating,
           sum(if(digit = '1' AND NOT is_cash, -amount, 0))::BIGINT AS investing,
           sum(if(digit IN ('2', '3'), -amount, 0))::BIGINT AS financing,
           sum(if(is_cash, amount, 0))::BIGINT AS cash_change
    FROM (SELECT *, subject_code LIKE '10%' AS is_cash
          FROM $described_postings
          QUALIFY bool_or(subject_code LIKE '10%') OVER (PARTITION BY ledger_id, entry_no, year_month))
    GROUP BY ALL
)
