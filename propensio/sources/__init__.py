"""Scans, loaders and sinks: tables, stored datasets, SQL, request files, catalog, models."""
