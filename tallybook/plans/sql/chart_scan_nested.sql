WITH categories AS (
    SELECT *, row_number() OVER (PARTITION BY scheme_id ORDER BY place)::INTEGER AS category_no
    FROM (
        SELECT scheme_id, m.key AS category, min(m.id) AS place, last(m.value ORDER BY m.id) AS codes
        FROM $readable_json f, json_each(f.json_text) m
        WHERE shape = 'nested'
        GROUP BY ALL
    )
), listed AS (
    SELECT scheme_id, category_no, category, m.key AS subject_code, last(m.value ORDER BY m.id) AS body
    FROM categories c, json_each(c.codes) m
    WHERE json_type(c.codes) = 'OBJECT'
    GROUP BY ALL
)
SELECT scheme_id, category_no, subject_code, category, json_extract_string(body, '/name') AS subject,
       category_no = min(category_no) OVER (PARTITION BY scheme_id, subject_code) AS is_first
FROM listed
WHERE json_type(body, '/name') = 'VARCHAR'
