"""End-to-end pipeline runs, from exports or raw tables to published marts."""
