"""Shipment analytics on Spark: from CSV exports to a star schema, reports and a delay model."""

__version__ = "0.1.0"
