SELECT DISTINCT * FROM diagnosis_values
