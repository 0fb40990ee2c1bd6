SELECT diagnosis_id,
       patient_id,
       coalesce(icd10_code, 'unknown') AS icd10_code,
       coalesce(description, 'unknown') AS description,
       coalesce(diagnosis_date, usual_diagnosis_date) AS diagnosis_date,
       coalesce(diagnosing_physician, 'unknown') AS diagnosing_physician,
       coalesce(is_primary, 'unknown') AS is_primary,
       coalesce(severity, 'unknown') AS severity,
       coalesce(status, 'unknown') AS status,
       source_file,
       ingest_date,
       concat_ws(
           ',',
           if(r.description IS NULL, 'description', NULL),
           if(r.diagnosing_physician IS NULL, 'diagnosing_physician', NULL),
           if(r.diagnosis_date IS NULL AND usual_diagnosis_date IS NOT NULL,
              'diagnosis_date', NULL),
           if(r.icd10_code IS NULL, 'icd10_code', NULL),
           if(r.is_primary IS NULL, 'is_primary', NULL),
           if(r.severity IS NULL, 'severity', NULL),
           if(r.status IS NULL, 'status', NULL)
       ) AS imputed
FROM (
    SELECT *,
           DATE '1970-01-01' + floor(median(diagnosis_date - DATE '1970-01-01') OVER file)::INTEGER
               AS usual_diagnosis_date
    FROM cleaned_diagnoses
    WINDOW file AS (PARTITION BY source_file)
) r
