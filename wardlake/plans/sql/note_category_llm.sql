-- Without an endpoint: the recorded replies of the model that was called last.
WITH replies AS (
    SELECT title, lower(regexp_replace(
        first(reply ORDER BY asked_at DESC, reply), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
    )) AS label
    FROM model_replies
    WHERE reply IS NOT NULL
      AND model = (SELECT first(model ORDER BY asked_at DESC, model DESC) FROM model_replies)
    GROUP BY title
)
SELECT note_id, note_category,
       CASE
           WHEN label IS NULL THEN standard_category
           WHEN label IN ('admission', 'discharge', 'lab_review', 'nursing', 'consultation',
                          'progress', 'procedure') THEN label
           ELSE 'other'
       END AS standard_category,
       if(label IS NULL, 'rules', 'model') AS decided_by
FROM categorized_notes LEFT JOIN replies ON title = note_category
