"""Structured Streaming jobs that keep warehouse tables up to date.

Each ``start_*`` function takes streaming DataFrames and a warehouse and returns the running
query. Each ``stream_*`` function runs a job until all available input in a data directory is
processed. No job sets a watermark, so late-arriving corrections are always applied.
"""
