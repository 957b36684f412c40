"""Structured Streaming jobs that keep tables current as data arrives.

Every job writes through ``foreachBatch`` into a :class:`TableStore` with the
micro-batch id as the batch id, so a micro-batch replayed after a restart is
skipped, and keeps its progress in a checkpoint folder under the store.
"""
