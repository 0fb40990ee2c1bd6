SELECT lab_result_id, patient_id, l.test_name, test_value, range_low, range_high,
       CASE
           WHEN test_value IS NULL THEN 'no_value'
           WHEN coalesce(range_low, range_high) IS NULL THEN 'no_range'
           WHEN test_value < range_low THEN 'low'
           WHEN test_value > range_high THEN 'high'
           ELSE 'normal'
       END AS range_flag
FROM cleaned_labs l LEFT JOIN lab_reference_ranges r ON r.test_name = lower(l.test_name)
