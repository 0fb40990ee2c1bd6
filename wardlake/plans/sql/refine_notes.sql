SELECT note_id,
       patient_id,
       coalesce(note_category, 'unknown') AS note_category,
       coalesce(expected_category, 'unknown') AS expected_category,
       coalesce(note_date, usual_note_date) AS note_date,
       coalesce(author, 'unknown') AS author,
       coalesce(word_count, usual_word_count) AS word_count,
       coalesce(is_addendum, 'unknown') AS is_addendum,
       source_file,
       ingest_date,
       concat_ws(
           ',',
           if(r.author IS NULL, 'author', NULL),
           if(r.expected_category IS NULL, 'expected_category', NULL),
           if(r.is_addendum IS NULL, 'is_addendum', NULL),
           if(r.note_category IS NULL, 'note_category', NULL),
           if(r.note_date IS NULL AND usual_note_date IS NOT NULL,
              'note_date', NULL),
           if(r.word_count IS NULL AND usual_word_count IS NOT NULL,
              'word_count', NULL)
       ) AS imputed
FROM (
    SELECT *,
           DATE '1970-01-01' + floor(median(note_date - DATE '1970-01-01') OVER file)::INTEGER
               AS usual_note_date,
           median(word_count) OVER file AS usual_word_count
    FROM cleaned_notes
    WINDOW file AS (PARTITION BY source_file)
) r
