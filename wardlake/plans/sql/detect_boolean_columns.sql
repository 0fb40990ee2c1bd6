WITH cells(table_name, source_file, column_name, cell) AS (
    SELECT 'diagnoses', source_file,
           unnest(['diagnosis_id', 'patient_id', 'icd10_code', 'description',
                   'diagnosing_physician', 'is_primary', 'severity', 'status']),
           unnest([diagnosis_id, patient_id, icd10_code, description,
                   diagnosing_physician, is_primary, severity, status])
    FROM cleaned_diagnoses
    UNION ALL
    SELECT 'clinical_notes', source_file,
           unnest(['note_id', 'patient_id', 'note_category', 'expected_category', 'author',
                   'is_addendum']),
           unnest([note_id, patient_id, note_category, expected_category, author, is_addendum])
    FROM cleaned_notes
)
SELECT table_name, source_file, column_name, count(*) FILTER (cell = 'Y') AS true_count,
       count(*) FILTER (cell = 'N') AS false_count, count(*) FILTER (cell IS NULL) AS null_count
FROM cells
GROUP BY ALL
HAVING bool_and(cell IN ('Y', 'N'))
