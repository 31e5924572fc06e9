"""The review queue, reviewer decisions and flag store exports."""
