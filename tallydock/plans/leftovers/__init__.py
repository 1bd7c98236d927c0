"""Diagnostics and fallback matching for records left unmatched by the two matching tiers."""
