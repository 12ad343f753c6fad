"""Forecourt: profile, clean, explore, model and price used-vehicle sales on Spark."""

__version__ = "0.1.0"
