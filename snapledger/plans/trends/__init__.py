"""Voter roll trends over time, derived from the change log."""
