"""Data quality checks for landed and stored data: rejects, gaps, conflicts and drift."""
