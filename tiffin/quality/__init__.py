"""Data quality checks and diagnostics for raw and cleaned data."""
