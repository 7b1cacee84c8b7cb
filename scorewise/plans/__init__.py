"""Analyses, data-quality reports, ingestion and batch jobs over the tables."""
