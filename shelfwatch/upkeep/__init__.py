"""Table maintenance: ingestion, data quality checks, reloads, merges and exports."""
