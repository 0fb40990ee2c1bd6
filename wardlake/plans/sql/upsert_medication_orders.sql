SELECT * EXCLUDE (source_file, received_at), count(*) OVER (PARTITION BY medication_id) AS versions
FROM cleaned_medications
WHERE medication_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY medication_id
    ORDER BY received_at DESC,
             list_count([patient_id, medication_name, dosage, route, frequency,
                         prescribing_physician, status]) + list_count([start_date, end_date]) DESC,
             patient_id, medication_name, dosage, route, frequency, start_date, end_date,
             prescribing_physician, status
) = 1
