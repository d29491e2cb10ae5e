"""Synthetic test data and pure-Python reference implementations shared by the tests."""
