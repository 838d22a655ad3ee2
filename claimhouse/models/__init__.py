"""Models for pricing, retention, forecasting and fraud review."""
