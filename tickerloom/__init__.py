"""Build, maintain and analyse a directory of financial instruments with Apache Spark."""

__version__ = "0.1.0"
