"""End-to-end jobs. Each takes a session and the folder holding the catalog's
Parquet tables and returns the job's result as a DataFrame."""
