"""Data quality checks for source deliveries and for data loss or exposure across layers."""
