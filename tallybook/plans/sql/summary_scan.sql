SELECT * EXCLUDE (shape) FROM $saved_cells WHERE shape = 'sheet'
