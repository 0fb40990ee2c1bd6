SELECT patient_id, test_name, collection_date, lab_result_id, test_value
FROM cleaned_labs
WHERE patient_id IS NOT NULL AND test_name IS NOT NULL AND test_value IS NOT NULL
  AND collection_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id, test_name
    ORDER BY collection_date DESC, received_at DESC, lab_result_id DESC, test_value DESC
) = 1
