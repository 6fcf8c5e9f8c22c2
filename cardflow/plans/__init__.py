"""Whole jobs that write their results: loading, curation, merging, publishing and database export."""
