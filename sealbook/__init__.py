"""Sealbook: load, join and analyse the events of a preconfirmation market with Spark."""

__version__ = "0.1.0"
