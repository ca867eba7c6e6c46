"""A star-schema warehouse and a bronze/silver/gold lakehouse for incident data, built on PySpark."""

__version__ = "0.1.0"
