SELECT DISTINCT * FROM patient_values
