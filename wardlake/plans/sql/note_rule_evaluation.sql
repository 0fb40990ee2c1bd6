SELECT expected_category, standard_category, count(*) AS note_count,
       count(*) / sum(count(*)) OVER (PARTITION BY expected_category) AS share_of_expected,
       count(*) / sum(count(*)) OVER (PARTITION BY standard_category) AS share_of_predicted
FROM categorized_notes
WHERE expected_category IN ('admission', 'discharge', 'lab_review', 'nursing', 'consultation',
                            'progress', 'procedure', 'other')
GROUP BY expected_category, standard_category
