"""Streaming jobs that update their results incrementally as files arrive.

These jobs accept arbitrarily late data, so a watermark could never evict state. They therefore keep
state in stored tables rather than in the executors' state store. Each micro-batch reads only the
affected period partitions and writes only the changed rows.
"""
