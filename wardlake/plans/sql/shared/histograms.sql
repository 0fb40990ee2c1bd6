-- Twenty bins each for the ages and for the two tracked tests.
WITH points AS (
    SELECT 'age' AS series, age AS x FROM aged_patients WHERE age BETWEEN 0 AND 120
    UNION ALL
    SELECT word, test_value
    FROM cleaned_labs
    JOIN unnest(['hba1c', 'creatinine']) words(word) ON contains(lower(test_name), word)
    WHERE test_value IS NOT NULL
), spans AS (
    SELECT series, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low,
           max(x) + margin AS high, (high - low) / 20 AS width, unnest(range(1, 21))::INTEGER AS bin
    FROM points
    GROUP BY series
), bins AS (
    SELECT series, bin, low + (bin - 1) * width AS bin_low,
           if(bin = 20, high, low + bin * width) AS bin_high
    FROM spans
)
SELECT bins.*, count(x) AS count
FROM bins
LEFT JOIN points
    ON points.series = bins.series AND x >= bin_low - 1e-9 AND (x < bin_high - 1e-9 OR bin = 20)
GROUP BY ALL
