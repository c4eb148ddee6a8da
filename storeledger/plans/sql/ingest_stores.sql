SELECT * FROM ingest_stores
