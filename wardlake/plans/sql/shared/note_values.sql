-- Every delivered note with cleaned values, repeats included.
SELECT clean_text(note_id) AS note_id, clean_text(patient_id) AS patient_id,
       lower(clean_text(note_category)) AS note_category,
       lower(clean_text(expected_category)) AS expected_category,
       clean_date(note_date) AS note_date, clean_text(author) AS author, word_count,
       clean_text(is_addendum) AS is_addendum,
       source_file, received_at, received_at::DATE AS ingest_date
FROM clinical_notes
