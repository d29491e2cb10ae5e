"""Models that score every voter and are evaluated on a holdout set."""
