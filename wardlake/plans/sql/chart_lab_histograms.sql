SELECT test, bin, bin_low, bin_high, count, range_low::DOUBLE AS range_low,
       range_high::DOUBLE AS range_high
FROM histograms
JOIN (VALUES ('hba1c', 4.0, 5.7), ('creatinine', 0.7, 1.3)) ranges(test, range_low, range_high)
    ON test = series
