"""Road-sensor analytics and next-minute congestion forecasting on Apache Spark."""

__version__ = "0.1.0"
