"""PySpark bronze, silver and gold pipelines for insurance policy records."""
