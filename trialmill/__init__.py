"""Event ETL and quality control for brain-imaging studies, on Apache Spark."""

__version__ = "0.1.0"
