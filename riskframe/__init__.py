"""Spark jobs that predict, two hours ahead, whether a flight will depart 15 or more minutes late."""

__version__ = "0.1.0"
