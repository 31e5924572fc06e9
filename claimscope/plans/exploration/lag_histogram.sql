-- uses: binned=ordinary_lags equal_width_bins
SELECT * FROM equal_width_bins
