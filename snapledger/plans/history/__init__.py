"""Jobs that load and report on voting history."""
