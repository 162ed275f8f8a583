"""Manifest-driven ingestion of CSV files and workbooks into tables."""
