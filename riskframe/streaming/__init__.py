"""Structured Streaming versions of the cleaning, feature and scoring jobs.

Duplicates can arrive days later and some flights are months late, so no watermark is safe. Instead of keeping every
flight in the state store, each micro-batch looks up the affected days in the job's own tables.
"""
