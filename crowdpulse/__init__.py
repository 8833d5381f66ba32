"""Spark jobs for a live reaction service: ingest, counting, fan-out, feeds and audience reports."""

__version__ = "0.1.0"
