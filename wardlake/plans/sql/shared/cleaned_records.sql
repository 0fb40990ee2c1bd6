-- The cleaned rows of the five record datasets, with what each is about and how often it came.
SELECT dataset, patient_id, source_file, received_at, ingest_date, copies,
       coalesce(test_name, icd10_code, medication_name, gene, note_category) AS subject
FROM (
    SELECT 'labs' AS dataset, *, count(*) AS copies FROM lab_values GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'diagnoses' AS dataset, *, count(*) AS copies FROM diagnosis_values GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'medications' AS dataset, *, count(*) AS copies FROM medication_values GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'variants' AS dataset, *, count(*) AS copies FROM variant_values GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'notes' AS dataset, *, count(*) AS copies FROM note_values GROUP BY ALL
)
