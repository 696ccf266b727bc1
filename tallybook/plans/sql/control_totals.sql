WITH entries AS (
    SELECT ledger_id, entry_no, count(*) FILTER (is_kept) AS kept, count(*) FILTER (NOT is_kept) AS dropped,
           sum(amount) AS whole, sum(if(is_kept, amount, 0)) AS part
    FROM (SELECT *, line_id = min(line_id) OVER (PARTITION BY ledger_id, posting_no) AS is_kept FROM $numbered_lines)
    GROUP BY ALL
)
SELECT ledger_id, raw_lines, invalid_lines,
       coalesce(sum(kept), 0)::BIGINT AS kept_lines, coalesce(sum(dropped), 0)::BIGINT AS dropped_lines,
       coalesce(sum(part), 0)::BIGINT AS kept_sum, coalesce(sum(whole - part), 0)::BIGINT AS dropped_sum,
       count(*) FILTER (whole = 0 AND part <> 0) AS broken_entries,
       count(*) FILTER (whole <> 0 AND part = 0) AS mended_entries
FROM (SELECT ledger_id, count(*) AS raw_lines, count(*) FILTER (len(failed) > 0) AS invalid_lines
      FROM $judged_lines WHERE origin = 'typed' GROUP BY ALL) l
LEFT JOIN entries USING (ledger_id)
GROUP BY ALL
