SELECT scope, patient_id, count(*) AS diagnoses_count,
       count(*) FILTER (is_primary IN ('Y', 'y')) AS primary_diagnoses_count,
       first(icd10_code ORDER BY uses DESC, icd10_code) AS top_diagnosis_code
FROM (
    SELECT *, count(icd10_code) OVER (PARTITION BY scope, patient_id, icd10_code) AS uses
    FROM cleaned_diagnoses JOIN scopes USING (ingest_date)
)
GROUP BY scope, patient_id
