"""Binary classification of large tables on Apache Spark, from raw exports to model comparison."""

__version__ = "0.1.0"
