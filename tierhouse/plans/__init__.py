"""Warehouse models (silver, gold), checks, reports and pipelines."""
