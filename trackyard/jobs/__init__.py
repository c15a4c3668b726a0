"""Batch jobs: each reads its input paths, applies the operators and writes tables under ``output``."""
