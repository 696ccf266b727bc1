SELECT file_id, ledger_id, subject,
       row_number() OVER (PARTITION BY file_id ORDER BY place)::INTEGER AS member_no,
       CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '/id') = 'VARCHAR'
            THEN json_extract_string(body, '/id') END AS subject_code,
       CASE WHEN json_type(body, '/description') = 'VARCHAR'
            THEN json_extract_string(body, '/description') END AS description
FROM (
    SELECT file_id, ledger_id, m.key AS subject, min(m.id) AS place, last(m.value ORDER BY m.id) AS body
    FROM $readable_json f, json_each(f.json_text) m
    WHERE shape = 'flat'
    GROUP BY ALL
)
