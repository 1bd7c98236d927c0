"""Service-level reports that supplement the three marts."""
