"""Entry points over a folder of tables: reports, ingest, table jobs and search."""
