SELECT * EXCLUDE (scope) FROM scoped_variant_rollup WHERE scope = 'all'
