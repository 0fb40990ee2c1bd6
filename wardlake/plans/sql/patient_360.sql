SELECT * EXCLUDE (scope) FROM scoped_patient_360 WHERE scope = 'all'
