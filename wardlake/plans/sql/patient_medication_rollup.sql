SELECT * EXCLUDE (scope) FROM scoped_medication_rollup WHERE scope = 'all'
