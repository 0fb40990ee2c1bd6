SELECT * EXCLUDE (received_at) FROM cleaned_patients
