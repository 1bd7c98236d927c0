"""Reconciliation jobs, grouped by subject area.

Functions that take ``(spark, data_dir)`` are complete queries over the input tables in that
directory. They are composed of DataFrame transformations that can also be used independently.
"""
