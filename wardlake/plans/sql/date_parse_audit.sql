WITH cells(table_name, column_name, cell) AS (
    SELECT 'patients_flat', unnest(['date_of_birth', 'admission_dt', 'discharge_dt']),
           unnest([date_of_birth, admission_dt, discharge_dt])
    FROM patients_flat
    UNION ALL
    SELECT 'patients_nested',
           unnest(['birthdate', 'encounter_admissiondate', 'encounter_dischargedate']),
           unnest([birthdate, encounter.admissiondate, encounter.dischargedate])
    FROM patients_nested
    UNION ALL SELECT 'lab_results', 'collection_date', collection_date FROM lab_results
    UNION ALL SELECT 'diagnoses', 'diagnosis_date', diagnosis_date FROM diagnoses
    UNION ALL SELECT 'medications', 'start_date', start_date FROM medications
    UNION ALL SELECT 'medications', 'end_date', end_date FROM medications
    UNION ALL SELECT 'genomic_variants', 'sample_date', sample_date FROM genomic_variants
    UNION ALL SELECT 'clinical_notes', 'note_date', note_date FROM clinical_notes
)
SELECT table_name, column_name,
       CASE
           WHEN spelt IS NULL THEN 'missing'
           WHEN parsed IS NULL THEN 'unparsed'
           WHEN spelt LIKE '%Z' THEN 'yyyy-MM-ddTHH:mm:ssZ'
           WHEN spelt LIKE '____-%' THEN 'yyyy-MM-dd'
           WHEN spelt LIKE '____/%' THEN 'yyyy/MM/dd'
           WHEN spelt LIKE '__/%' THEN 'MM/dd/yyyy'
           ELSE 'dd-MM-yyyy'
       END AS outcome,
       count(*) AS value_count, min(parsed) AS first_date, max(parsed) AS last_date
FROM (SELECT *, clean_text(cell) AS spelt, clean_date(cell) AS parsed FROM cells)
GROUP BY ALL
