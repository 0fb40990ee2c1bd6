-- The records that should belong to a patient, and whether they fail to.
SELECT *, NOT EXISTS (SELECT 1 FROM unify_patients p WHERE p.patient_id = r.patient_id) AS is_orphan
FROM cleaned_records r
WHERE dataset != 'notes'
