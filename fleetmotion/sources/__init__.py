"""Batch and streaming readers for archive tables and folders of CSV files."""
