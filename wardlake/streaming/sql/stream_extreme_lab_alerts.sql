WITH baseline AS (
    SELECT test_name, quantile_cont(test_value, 0.75) - quantile_cont(test_value, 0.25) AS spread,
           round(median(test_value) - 3 * spread, 6) AS threshold_low,
           round(median(test_value) + 3 * spread, 6) AS threshold_high
    FROM cleaned_labs
    WHERE ingest_date = (SELECT min(ingest_date) FROM cleaned_labs)
    GROUP BY test_name
)
SELECT lab_result_id, patient_id, test_name, test_value, ingest_date, threshold_low, threshold_high
FROM cleaned_labs JOIN baseline USING (test_name)
WHERE test_value < threshold_low - 1e-9 OR test_value > threshold_high + 1e-9
