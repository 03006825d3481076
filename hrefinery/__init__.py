"""Link analytics for web-crawl archives on Apache Spark."""

__version__ = "0.1.0"
