"""A Spark warehouse for a city's service requests: extract, load, model, validate and report."""

__version__ = "0.1.0"
