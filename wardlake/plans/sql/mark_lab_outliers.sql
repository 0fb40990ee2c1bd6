SELECT lab_result_id, patient_id, test_name, test_value, fence_low, fence_high, is_outlier
FROM lab_quartiles
