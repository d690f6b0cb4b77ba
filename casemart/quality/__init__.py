"""Data quality checks, the quality gate, and load and build audits."""
