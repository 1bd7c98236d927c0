"""Data models: two staging tables, the match map, the joined table and three marts."""
