"""Raw tables, delivered files, ingestion rules and table publishing."""
