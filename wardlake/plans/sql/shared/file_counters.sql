-- The cleaning counters of every source file.
WITH delivered AS (
    SELECT dataset, source_file, sum(copies)::BIGINT AS rows_in FROM cleaned_records GROUP BY ALL
    UNION ALL
    SELECT 'patients', source_file, count(*) FROM patient_values GROUP BY ALL
), refined AS (
    SELECT 'patients' AS dataset, source_file, imputed FROM refine_patients
    UNION ALL SELECT 'labs', source_file, imputed FROM refine_labs
    UNION ALL SELECT 'diagnoses', source_file, imputed FROM refine_diagnoses
    UNION ALL SELECT 'medications', source_file, imputed FROM refine_medications
    UNION ALL SELECT 'variants', source_file, imputed FROM refine_variants
    UNION ALL SELECT 'notes', source_file, imputed FROM refine_notes
)
SELECT dataset, source_file, rows_in, count(*) AS rows_out,
       rows_in - count(*) AS duplicates_removed,
       sum(if(imputed = '', 0, len(string_split(imputed, ','))))::BIGINT AS nulls_handled
FROM delivered JOIN refined USING (dataset, source_file)
GROUP BY dataset, source_file, rows_in
