SELECT * FROM $numbered_rows WHERE origin = 'typed'
