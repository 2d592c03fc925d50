"""Structured Streaming jobs.

Corrections arrive weeks late, so no stream uses a watermark to drop late data. Without one, Spark's state store
can never evict entries. Most streams therefore keep their state in date-partitioned tables, where
a micro-batch processes only the affected dates and adaptive query execution can still handle skewed keys.
"""
