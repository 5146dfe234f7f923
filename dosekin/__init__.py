"""Medication master data on Spark: drug package equivalence and pricing."""

__version__ = "0.1.0"
