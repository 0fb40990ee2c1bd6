SELECT * FROM cleaned_variants
WHERE lower(clinical_significance) IN ('pathogenic', 'likely pathogenic')
