"""Timetables, vehicle positions and network analysis for public-transport feeds, on Spark."""

__version__ = "0.1.0"
