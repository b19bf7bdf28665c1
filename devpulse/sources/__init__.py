"""Raw data ingestion, and readers and writers for tables and files."""
