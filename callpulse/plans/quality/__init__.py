"""Data quality checks and sensitivity analyses for reports."""
