"""Tallydock reconciles orders with warehouse shipments on Apache Spark."""

__version__ = "0.2.0"
