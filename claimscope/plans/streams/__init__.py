"""Final states of the streaming jobs, backfilled from stored tables."""
