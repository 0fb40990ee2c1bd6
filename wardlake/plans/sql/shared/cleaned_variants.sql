SELECT DISTINCT * FROM variant_values
