"""Spark jobs to publish, validate, deduplicate, store, monitor and report on parking-slot events."""

__version__ = "0.1.0"
