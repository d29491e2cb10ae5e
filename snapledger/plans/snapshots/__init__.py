"""Loading voter roll snapshots into the ledger, and comparing snapshots with each other."""
