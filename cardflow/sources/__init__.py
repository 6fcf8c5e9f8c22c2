"""Reading raw tables, delivered JSON lines and database tables."""
