"""Report products composed from the operators: panels, summaries, report tables and quality checks."""
