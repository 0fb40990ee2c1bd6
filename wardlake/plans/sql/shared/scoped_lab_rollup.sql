WITH results AS (
    SELECT *, quantile_cont(test_value, 0.25) OVER test AS q1,
           quantile_cont(test_value, 0.75) OVER test AS q3
    FROM cleaned_labs JOIN scopes USING (ingest_date)
    WINDOW test AS (PARTITION BY scope, test_name)
)
SELECT scope, patient_id, count(*) OVER patient AS labs_count, collection_date AS latest_lab_date,
       test_value AS latest_lab_value, test_name AS latest_lab_test,
       count(test_name) FILTER (
           test_value < round(q1 - 1.5 * (q3 - q1), 6) - 1e-9
           OR test_value > round(q3 + 1.5 * (q3 - q1), 6) + 1e-9
       ) OVER patient AS abnormal_lab_count
FROM results
WINDOW patient AS (PARTITION BY scope, patient_id)
QUALIFY row_number() OVER (
    patient ORDER BY collection_date DESC, received_at DESC, lab_result_id DESC, test_name DESC,
                     test_value DESC
) = 1
