"""Streaming queries that incrementally update tables as new data arrives.

Reports can arrive years late and must still be processed, so no stream has a watermark. Per-fund
state is therefore kept in the partitioned output table rather than in Spark's state store, which
would grow without bound. Batches are idempotent, so results are exactly-once across restarts.
"""
