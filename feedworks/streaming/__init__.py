"""Structured Streaming jobs that keep warehouse tables up to date.

``orders`` and ``revenue`` start queries on streaming DataFrames from any source. ``backfills`` runs
each query over stored tables, restarting it between increments, and returns the final table.
"""
