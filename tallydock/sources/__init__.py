"""Data sources and sinks: input tables, CSV exports and the warehouse."""
