SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY posting_no) AS row_no
FROM (
    SELECT *
    FROM (SELECT *, false AS is_carryover FROM postings
          UNION ALL BY NAME
          SELECT *, true AS is_carryover FROM $carryover)
    QUALIFY row_number() OVER (PARTITION BY ledger_id, posting_no ORDER BY is_carryover, subject_code) = 1
)
