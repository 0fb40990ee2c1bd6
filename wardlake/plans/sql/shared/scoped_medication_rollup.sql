SELECT scope, patient_id, count(*) AS medications_count,
       count(*) FILTER (status = 'active') AS active_medications_count,
       first(medication_name ORDER BY uses DESC, medication_name) AS top_medication
FROM (
    SELECT *, count(medication_name) OVER (PARTITION BY scope, patient_id, medication_name) AS uses
    FROM cleaned_medications JOIN scopes USING (ingest_date)
)
GROUP BY scope, patient_id
