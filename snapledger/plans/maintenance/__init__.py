"""Repairs, rollbacks and purges of the stored ledger."""
