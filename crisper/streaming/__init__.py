"""Structured Streaming jobs on the live inventory feed.

Corrections can arrive arbitrarily late, so no watermark can finalize a day and a state store
could never evict. State is kept in partitioned tables instead, and each micro-batch rewrites only
the affected days. Every batch handler is idempotent, which together with the stream's checkpoint
gives each job exactly-once semantics.
"""
