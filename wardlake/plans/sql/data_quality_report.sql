SELECT f.*,
       (SELECT count(DISTINCT patient_id) FROM linked_records r
        WHERE is_orphan AND r.dataset = f.dataset AND r.source_file = f.source_file)
           AS orphan_records_found
FROM file_counters f
