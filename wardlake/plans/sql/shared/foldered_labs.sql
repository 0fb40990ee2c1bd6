SELECT *, regexp_replace(lower(coalesce(test_name, 'unknown')), '[ /-]', '_', 'g') AS test_partition
FROM cleaned_labs
