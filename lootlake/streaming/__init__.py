"""Structured Streaming jobs over feed deliveries.

Each job reads a feed as a stream of files and writes through `foreachBatch`
into stores whose batches are written exactly once (see
`lootlake.sources.incremental.BatchStore`): a micro-batch replayed after a
restart from the checkpoint replaces its own partial output or is skipped if
already committed, so the final tables never hold a row twice.
"""
