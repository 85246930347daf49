"""Star-rating analytics on Spark: ingest, split, profile, model, evaluate and serve."""

__version__ = "0.1.0"
