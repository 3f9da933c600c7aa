"""Structured Streaming jobs: idempotent raw ingest, a daily bridge mart kept
correct under late rows, and per-update peg alerts.

None of them uses a watermark: late rows are never dropped. Deduplication uses
the written raw table (keyed, partitioned by event month) instead of unbounded
streaming state, and every micro-batch write is idempotent, so a batch replayed
after a failure or restart changes nothing.
"""
