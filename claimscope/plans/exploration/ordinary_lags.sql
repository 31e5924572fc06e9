-- The lags of at most 400 days, to be counted in 80 bins.
-- uses: filing_lags
SELECT x, 80 AS bins FROM filing_lags WHERE x <= 400
