"""Spark analytics for a used-vehicle marketplace feed.

The package ingests listing search replies, deduplicates and enriches sold
listings, audits their quality, imputes gaps by nearest neighbours, segments
the market by price, computes trends and trains per-segment price models.
Every job is a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
