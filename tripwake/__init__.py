"""Bus telemetry on Spark: load GPS readings and stop events, rebuild trips and analyse them."""

__version__ = "0.1.0"
