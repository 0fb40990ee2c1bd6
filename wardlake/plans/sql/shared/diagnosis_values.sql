-- Every delivered diagnosis with cleaned values, repeats included.
SELECT clean_text(diagnosis_id) AS diagnosis_id, clean_text(patient_id) AS patient_id,
       clean_text(icd10_code) AS icd10_code, clean_text(description) AS description,
       clean_date(diagnosis_date) AS diagnosis_date,
       clean_text(diagnosing_physician) AS diagnosing_physician,
       clean_text(is_primary) AS is_primary, lower(clean_text(severity)) AS severity,
       lower(clean_text(status)) AS status,
       source_file, received_at, received_at::DATE AS ingest_date
FROM diagnoses
