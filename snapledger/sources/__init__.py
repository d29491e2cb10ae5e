"""I/O for tables, the ledger, text files, archives and scratch space."""
