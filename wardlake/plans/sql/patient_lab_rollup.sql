SELECT * EXCLUDE (scope) FROM scoped_lab_rollup WHERE scope = 'all'
