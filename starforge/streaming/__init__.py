"""Structured Streaming jobs over the delivered feeds.

Each job reads a feed folder with ``readStream`` and applies every
micro-batch with ``foreachBatch``. The batch function is idempotent: stores
are append-only and de-duplicated on read, and derived tables are rebuilt
only for the partitions a batch touched (dynamic partition overwrite), so a
batch replayed after a restart gives the same tables. Progress lives in the
stream's checkpoint folder.
"""
