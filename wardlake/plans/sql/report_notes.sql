(SELECT 'top_note_categories' AS metric, coalesce(note_category, 'unknown') AS category,
        count(*)::DOUBLE AS value
 FROM cleaned_notes GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL
(SELECT 'notes_per_author', author, count(*)
 FROM cleaned_notes WHERE author IS NOT NULL GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL
SELECT 'word_count_stats', unnest(['mean', 'median', 'min', 'max', 'count']),
       unnest([avg(word_count), median(word_count), min(word_count), max(word_count),
               count(word_count)])
FROM cleaned_notes
UNION ALL
SELECT 'addendum_count', 'all', count(*) FILTER (is_addendum IN ('Y', 'y')) FROM cleaned_notes
UNION ALL
SELECT 'addendum_rate_pct', 'all', coalesce(avg(if(is_addendum IN ('Y', 'y'), 100, 0)), 0)
FROM cleaned_notes
