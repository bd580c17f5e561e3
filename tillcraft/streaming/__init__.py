"""Incremental and streaming versions of the sales-feed jobs."""
