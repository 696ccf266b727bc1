SELECT ledger_id, from_code, to_code, sum(sent) AS flow, count(DISTINCT entry_no) AS entry_count
FROM $leg_links
GROUP BY ALL
