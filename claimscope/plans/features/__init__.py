"""Features of cleaned claims and the profiles used to compute them."""
