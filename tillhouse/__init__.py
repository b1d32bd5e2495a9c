"""Tillhouse turns messy retail invoice files into a validated warehouse table on Spark."""

__version__ = "0.1.0"
