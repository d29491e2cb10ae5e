"""Field-level change feeds: the voter, old value, new value and timestamp of each change."""
