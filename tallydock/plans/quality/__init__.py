"""Data quality: the check suite, audits for issues masked by reconciliation, and data profiling."""
