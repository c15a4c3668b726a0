"""Compact index structures that each task builds for its own shard. All support vectorised batch queries."""
