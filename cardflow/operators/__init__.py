"""Operators: DataFrame-to-DataFrame cleaning, reports, analytics, data quality, estimates and account maintenance."""
