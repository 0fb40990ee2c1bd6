-- Every delivered medication record with cleaned values, repeats included.
SELECT clean_text(medication_id) AS medication_id, clean_text(patient_id) AS patient_id,
       clean_text(medication_name) AS medication_name, clean_text(dosage) AS dosage,
       clean_text(route) AS route, clean_text(frequency) AS frequency,
       clean_date(start_date) AS start_date, clean_date(end_date) AS end_date,
       clean_text(prescribing_physician) AS prescribing_physician,
       lower(clean_text(status)) AS status,
       source_file, received_at, received_at::DATE AS ingest_date
FROM medications
