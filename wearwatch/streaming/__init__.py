"""Structured Streaming jobs. Each ``start_*`` function returns its running query.

These jobs accept arbitrarily late data, so none uses a watermark. State that grows with every file or reading,
such as deduplication state, is kept in date-partitioned stored tables rather than on the executors.
"""
