"""Product-review analytics on Spark: features, risk and sentiment models, and monitoring."""

__version__ = "0.1.0"
