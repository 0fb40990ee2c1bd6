SELECT medication_id,
       patient_id,
       coalesce(medication_name, 'unknown') AS medication_name,
       coalesce(dosage, 'unknown') AS dosage,
       coalesce(route, 'unknown') AS route,
       coalesce(frequency, 'unknown') AS frequency,
       coalesce(start_date, usual_start_date) AS start_date,
       coalesce(end_date, usual_end_date) AS end_date,
       coalesce(prescribing_physician, 'unknown') AS prescribing_physician,
       coalesce(status, 'unknown') AS status,
       source_file,
       ingest_date,
       concat_ws(
           ',',
           if(r.dosage IS NULL, 'dosage', NULL),
           if(r.end_date IS NULL AND usual_end_date IS NOT NULL,
              'end_date', NULL),
           if(r.frequency IS NULL, 'frequency', NULL),
           if(r.medication_name IS NULL, 'medication_name', NULL),
           if(r.prescribing_physician IS NULL, 'prescribing_physician', NULL),
           if(r.route IS NULL, 'route', NULL),
           if(r.start_date IS NULL AND usual_start_date IS NOT NULL,
              'start_date', NULL),
           if(r.status IS NULL, 'status', NULL)
       ) AS imputed
FROM (
    SELECT *,
           DATE '1970-01-01' + floor(median(start_date - DATE '1970-01-01') OVER file)::INTEGER
               AS usual_start_date,
           DATE '1970-01-01' + floor(median(end_date - DATE '1970-01-01') OVER file)::INTEGER
               AS usual_end_date
    FROM cleaned_medications
    WINDOW file AS (PARTITION BY source_file)
) r
