"""Structured Streaming jobs.

Each ``start_*`` function stores its output and checkpoint under one ``root``, so restarting with
the same root neither loses nor duplicates data. ``RunOptions`` controls whether it keeps running.

No job sets a watermark, because late-arriving rows must always be counted. State therefore grows
with the number of keys, and is stored in RocksDB rather than on the heap.
"""
