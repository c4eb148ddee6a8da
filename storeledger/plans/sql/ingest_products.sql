SELECT * FROM ingest_products
