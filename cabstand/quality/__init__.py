"""Data quality checks for incoming files: previews, profiling, audits and quarantine."""
