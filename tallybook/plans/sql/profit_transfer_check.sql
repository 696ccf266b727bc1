SELECT ledger_id, year_month, profit, coalesce(booked, 0) AS transferred,
       CASE WHEN booked IS NULL THEN 'missing' WHEN booked = profit THEN 'ok' ELSE 'differs' END AS status,
       (sum(profit - coalesce(booked, 0)) OVER (PARTITION BY ledger_id ORDER BY year_month))::BIGINT AS untransferred
FROM (
    SELECT ledger_id, year_month, sum(if(digit IN ('4', '5'), -amount, 0))::BIGINT AS profit,
           (sum(amount) FILTER (digit = '6'))::BIGINT AS booked
    FROM $described_postings
    GROUP BY ALL
)
