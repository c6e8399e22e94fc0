"""Data quality audits for invalid, missing, late and duplicate records."""
