WITH entries AS (
    SELECT lower(clean_text(phrase)) AS note_category, lower(clean_text(category)) AS chosen,
           updated_at
    FROM category_overrides
), latest AS (
    SELECT note_category, first(chosen ORDER BY updated_at DESC, chosen) AS chosen
    FROM entries
    WHERE chosen IS NOT NULL
    GROUP BY note_category
)
SELECT note_id, note_category,
       CASE
           WHEN chosen IS NULL THEN standard_category
           WHEN chosen IN ('admission', 'discharge', 'lab_review', 'nursing', 'consultation',
                           'progress', 'procedure') THEN chosen
           ELSE 'other'
       END AS standard_category,
       if(chosen IS NULL, 'rules', 'lookup') AS decided_by
FROM categorized_notes LEFT JOIN latest USING (note_category)
