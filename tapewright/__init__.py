"""Market-data jobs on Spark: ingest the feeds, build the star schema, and run audits and analytics."""

__version__ = "0.1.0"
