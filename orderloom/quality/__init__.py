"""Read-only data quality checks and audits between pipeline stages. Each returns its results as a DataFrame."""
