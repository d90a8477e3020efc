"""Structured Streaming jobs that incrementally update results as ledger rows arrive.

Each job stores its output table and checkpoint under one target path. Restarting with the same target
resumes from the checkpoint with exactly-once semantics. Late data is always accepted, so the jobs use
no watermark and hold no state in memory. State is persisted in tables, as are the static inputs, which
are sorted by ``tx_id`` at startup. For both, a micro-batch reads only the files that overlap its id
ranges.
"""
