"""Ride-time models, trained deterministically with Spark aggregations."""
