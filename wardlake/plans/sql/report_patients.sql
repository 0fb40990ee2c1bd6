SELECT 'gender_distribution' AS metric, coalesce(lower(sex), 'unknown') AS category,
       count(*) AS value
FROM cleaned_patients GROUP BY ALL
UNION ALL
SELECT 'blood_group_distribution', coalesce(blood_group, 'unknown'), count(*)
FROM cleaned_patients GROUP BY ALL
UNION ALL
SELECT 'patients_per_site', site, count(*) FROM cleaned_patients WHERE site IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'age_distribution', coalesce(bucket, 'unknown'), count(source_file)
FROM (SELECT *, (DATE '2026-01-01' - date_of_birth) / 365.25::DOUBLE AS age FROM cleaned_patients)
FULL JOIN age_buckets ON age >= first_age AND age < end_age
GROUP BY ALL
