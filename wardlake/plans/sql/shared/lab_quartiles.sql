-- Each cleaned lab result with the limits of its test.
SELECT *,
       coalesce(test_value < fence_low - 1e-9 OR test_value > fence_high + 1e-9, false)
           AS is_outlier,
       coalesce(test_value < threshold_low - 1e-9 OR test_value > threshold_high + 1e-9, false)
           AS is_extreme
FROM cleaned_labs
LEFT JOIN (
    SELECT test_name, quantile_cont(test_value, 0.25) AS q1, quantile_cont(test_value, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 6) AS fence_low,
           round(q3 + 1.5 * (q3 - q1), 6) AS fence_high,
           round(median(test_value) - 3 * (q3 - q1), 6) AS threshold_low,
           round(median(test_value) + 3 * (q3 - q1), 6) AS threshold_high
    FROM cleaned_labs
    GROUP BY test_name
) USING (test_name)
