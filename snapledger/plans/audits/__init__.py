"""Read-only audits of the ledger, the code lists and incoming files."""
