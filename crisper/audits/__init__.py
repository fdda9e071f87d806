"""Data quality audits and repairs for the input tables."""
