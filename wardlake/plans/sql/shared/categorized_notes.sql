SELECT *,
       CASE
           WHEN regexp_matches(note_category, 'admit|admission|intake|evaluation') THEN 'admission'
           WHEN regexp_matches(note_category, 'discharge|d/c|dc') THEN 'discharge'
           WHEN regexp_matches(note_category, 'lab|test|result|review') THEN 'lab_review'
           WHEN regexp_matches(note_category, 'nursing|nurse|rn|progress documentation')
               THEN 'nursing'
           WHEN regexp_matches(note_category, 'consult|specialist') THEN 'consultation'
           WHEN regexp_matches(note_category, 'progress|rounding|follow-up|daily') THEN 'progress'
           WHEN regexp_matches(note_category, 'procedure|interventional|surgery|operative')
               THEN 'procedure'
           ELSE 'other'
       END AS standard_category
FROM cleaned_notes
