SELECT * FROM ingest_customers
