-- uses: binned=invoice_sizes equal_width_bins
SELECT * FROM equal_width_bins
