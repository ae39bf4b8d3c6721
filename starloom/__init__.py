"""Load, validate and analyse a film-rental star schema on Apache Spark."""

__version__ = "0.1.0"
