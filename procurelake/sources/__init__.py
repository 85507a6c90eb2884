"""Sources and sinks: source tables, landing CSV files, the cursor ledger, silver tables."""
