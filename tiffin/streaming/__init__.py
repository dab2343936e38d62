"""Structured Streaming jobs that consume the order feed and the landing directory.

Records can arrive weeks late, and corrections can move orders between hours and riders. Neither may be dropped, so no
watermark can close a window and a state store would grow unbounded. These jobs instead keep their state in partitioned
tables in the ``state`` layer. Each micro-batch writes idempotently to the affected partitions, which, combined with the
query checkpoint, gives exactly-once results across restarts.
"""
