SELECT ledger_id, posting_date,
       lag(n, 1, 0) OVER (PARTITION BY ledger_id, posting_date ORDER BY n) + 1 AS gap_start, n - 1 AS gap_end
FROM (SELECT DISTINCT ledger_id, posting_date, try_cast(regexp_extract(remarks, '[0-9]{2}\z') AS INTEGER) AS n
      FROM postings)
WHERE n BETWEEN 1 AND 49
QUALIFY gap_start <= gap_end
