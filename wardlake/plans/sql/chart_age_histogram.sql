SELECT * EXCLUDE (series) FROM histograms WHERE series = 'age'
