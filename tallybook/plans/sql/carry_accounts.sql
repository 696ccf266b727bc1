SELECT * FROM $monthly_totals WHERE left(subject_code, 1) IN ('1', '2')
