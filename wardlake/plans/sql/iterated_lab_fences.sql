WITH RECURSIVE passes AS (
    SELECT test_name, 0 AS rounds, list(test_value) AS kept, count(*) AS total
    FROM cleaned_labs
    WHERE test_name IS NOT NULL AND test_value IS NOT NULL
    GROUP BY test_name
    UNION ALL
    SELECT test_name, rounds + 1, inside, total
    FROM (
        SELECT *, [x FOR x IN kept IF x >= low - 1e-9 AND x <= high + 1e-9] AS inside
        FROM (
            SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
                   list_aggregate(kept, 'quantile_cont', 0.75) AS q3,
                   round(q1 - 1.5 * (q3 - q1), 6) AS low, round(q3 + 1.5 * (q3 - q1), 6) AS high
            FROM passes
        )
    )
    WHERE len(inside) < len(kept)
)
SELECT test_name, rounds, len(kept) AS kept_count, total - len(kept) AS removed_count,
       round(q1 - 1.5 * (q3 - q1), 6) AS fence_low, round(q3 + 1.5 * (q3 - q1), 6) AS fence_high
FROM (
    SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
           list_aggregate(kept, 'quantile_cont', 0.75) AS q3
    FROM passes
)
QUALIFY rounds = max(rounds) OVER (PARTITION BY test_name)
