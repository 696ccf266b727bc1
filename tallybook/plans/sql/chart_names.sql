SELECT file_id, subject_code, arg_min(subject, member_no) AS subject FROM $chart_scan GROUP BY ALL
