WITH checks(dataset, source_file, no_patient, no_date, strays) AS (
    SELECT 'labs', source_file, patient_id IS NULL, collection_date IS NULL, false FROM cleaned_labs
    UNION ALL
    SELECT 'diagnoses', source_file, patient_id IS NULL, diagnosis_date IS NULL,
           severity NOT IN ('mild', 'moderate', 'severe')
    FROM cleaned_diagnoses
    UNION ALL
    SELECT 'medications', source_file, patient_id IS NULL, start_date IS NULL, false
    FROM cleaned_medications
    UNION ALL
    SELECT 'variants', source_file, patient_id IS NULL, sample_date IS NULL,
           allele_frequency < 0 OR allele_frequency > 1
    FROM cleaned_variants
    UNION ALL
    SELECT 'notes', source_file, patient_id IS NULL, note_date IS NULL, false FROM cleaned_notes
)
SELECT dataset, source_file, count(*) AS row_count, count(*) FILTER (no_patient) AS missing_patient,
       count(*) FILTER (no_date) AS missing_date, count(*) FILTER (strays) AS out_of_domain,
       count(*) FILTER (no_patient OR no_date OR strays) AS bad_rows,
       50 * bad_rows <= row_count AS passed,
       if(passed, row_count - bad_rows, 0) AS published_rows,
       row_count - published_rows AS quarantined_rows
FROM checks
GROUP BY dataset, source_file
