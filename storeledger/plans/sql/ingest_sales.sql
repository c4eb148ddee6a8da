SELECT * FROM ingest_sales
