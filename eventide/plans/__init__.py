"""The jobs: each function reads the raw tables from a folder and returns the
result DataFrame of one job. Modules group them by input table."""
