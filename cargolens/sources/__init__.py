"""Readers and writers for input tables, CSV exports, published datasets, databases and services."""
