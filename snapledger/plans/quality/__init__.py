"""Step-by-step inspection of pending snapshot lines, and quarantining of bad lines."""
