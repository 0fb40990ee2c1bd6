WITH dated (dataset, record_id, event_date, end_date, patient_id, source_file, ingest_date) AS (
    SELECT 'patients', patient_id, admission_dt, discharge_dt, patient_id, source_file, ingest_date
    FROM cleaned_patients
    UNION ALL
    SELECT 'labs', lab_result_id, collection_date, NULL, patient_id, source_file, ingest_date
    FROM cleaned_labs
    UNION ALL
    SELECT 'diagnoses', diagnosis_id, diagnosis_date, NULL, patient_id, source_file, ingest_date
    FROM cleaned_diagnoses
    UNION ALL
    SELECT 'medications', medication_id, start_date, end_date, patient_id, source_file, ingest_date
    FROM cleaned_medications
    UNION ALL
    SELECT 'variants', variant_id, sample_date, NULL, patient_id, source_file, ingest_date
    FROM cleaned_variants
    UNION ALL
    SELECT 'notes', note_id, note_date, NULL, patient_id, source_file, ingest_date
    FROM cleaned_notes
), births AS (
    SELECT patient_id, min(date_of_birth) AS born FROM unify_patients GROUP BY patient_id
), gaps AS (
    SELECT dataset, record_id, patient_id, source_file, event_date,
           unnest(['ends_before_start', 'delivered_before_event', 'event_before_birth']) AS rule,
           unnest([event_date - end_date, event_date - ingest_date, born - event_date])::INTEGER
               AS days_apart
    FROM dated LEFT JOIN births USING (patient_id)
)
SELECT * FROM gaps WHERE days_apart > 0
