"""Ingestion: read CSV files, apply the validation rules and overwrite the raw tables."""
