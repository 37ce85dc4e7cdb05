"""Data-quality audits and validated ingestion for both domains."""
