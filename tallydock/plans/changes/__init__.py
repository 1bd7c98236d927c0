"""Change tracking: merging late-arriving records and detecting changes between consecutive exports."""
