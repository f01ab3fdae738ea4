"""Compute flight features as of two hours before departure and assemble them into one table."""
