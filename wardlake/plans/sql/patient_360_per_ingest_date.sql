SELECT TRY_CAST(scope AS DATE) AS ingest_date, * EXCLUDE (scope)
FROM scoped_patient_360
WHERE scope NOT IN ('all', 'before')
