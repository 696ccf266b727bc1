SELECT *, CASE WHEN posting_count = 1 THEN 'lone_leg' WHEN debits = 0 OR credits = 0 THEN 'same_sign'
               WHEN debits = 10 * credits::HUGEINT OR credits = 10 * debits::HUGEINT THEN 'extra_zero'
               WHEN (debits - credits) % 9 = 0 THEN 'swapped_digits' ELSE 'other' END AS cause
FROM (
    SELECT ledger_id, entry_no, min(posting_date) AS first_date, count(*)::INTEGER AS posting_count,
           sum(greatest(amount, 0))::BIGINT AS debits, sum(greatest(-amount, 0))::BIGINT AS credits
    FROM $described_postings
    GROUP BY ALL
)
WHERE debits <> credits
