"""Historical and current versions of voter records, derived from the change log."""
