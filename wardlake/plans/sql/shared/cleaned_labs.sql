SELECT DISTINCT * FROM lab_values
