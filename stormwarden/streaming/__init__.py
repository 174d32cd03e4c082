"""Incrementally updated tables with exactly-once semantics and support for arbitrarily late data."""
