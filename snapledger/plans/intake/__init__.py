"""Jobs that register incoming files in the manifest and ingest their contents into the staging tables."""
