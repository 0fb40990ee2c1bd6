SELECT * EXCLUDE (scope) FROM scoped_diagnosis_rollup WHERE scope = 'all'
