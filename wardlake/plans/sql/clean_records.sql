SELECT * EXCLUDE (received_at) FROM cleaned_diagnoses
