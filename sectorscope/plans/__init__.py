"""Jobs composed from the operators: daily snapshot, sector report, ingest, merge and resume."""
