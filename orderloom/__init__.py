"""Order and customer analytics for a web shop, as Spark jobs."""

__version__ = "0.1.0"
