-- Every delivered lab result with cleaned values, repeats included.
SELECT clean_text(lab_result_id) AS lab_result_id, clean_text(patient_ref) AS patient_id,
       clean_text(test_name) AS test_name, if(isfinite(test_value), test_value, NULL) AS test_value,
       clean_text(test_unit) AS test_unit, clean_date(collection_date) AS collection_date,
       clean_text(ordering_physician) AS ordering_physician, clean_text(site_name) AS site_name,
       source_file, received_at, received_at::DATE AS ingest_date
FROM lab_results
