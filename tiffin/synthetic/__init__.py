"""Data for development and load tests: synthetic tables, injected defects and referentially consistent samples.

Output is deterministic for a given seed, regardless of partitioning.
"""
