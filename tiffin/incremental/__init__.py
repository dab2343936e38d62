"""Incremental loads that produce the same tables as a full rebuild.

Every step is idempotent: replaying a load, or retrying it after a crash, produces the same rows.
"""
