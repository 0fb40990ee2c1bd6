SELECT lab_result_id,
       patient_id,
       coalesce(test_name, 'unknown') AS test_name,
       coalesce(test_value, usual_test_value) AS test_value,
       coalesce(test_unit, 'unknown') AS test_unit,
       coalesce(collection_date, usual_collection_date) AS collection_date,
       coalesce(ordering_physician, 'unknown') AS ordering_physician,
       coalesce(site_name, 'unknown') AS site_name,
       source_file,
       ingest_date,
       concat_ws(
           ',',
           if(r.collection_date IS NULL AND usual_collection_date IS NOT NULL,
              'collection_date', NULL),
           if(r.ordering_physician IS NULL, 'ordering_physician', NULL),
           if(r.site_name IS NULL, 'site_name', NULL),
           if(r.test_name IS NULL, 'test_name', NULL),
           if(r.test_unit IS NULL, 'test_unit', NULL),
           if(r.test_value IS NULL AND usual_test_value IS NOT NULL,
              'test_value', NULL)
       ) AS imputed,
       test_partition
FROM (
    SELECT *,
           median(test_value) OVER (PARTITION BY source_file, test_name) AS usual_test_value,
           DATE '1970-01-01' + floor(median(collection_date - DATE '1970-01-01') OVER file)::INTEGER
               AS usual_collection_date
    FROM foldered_labs
    WINDOW file AS (PARTITION BY source_file)
) r
