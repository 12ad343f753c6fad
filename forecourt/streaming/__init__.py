"""Structured Streaming jobs that incrementally update stored tables.

Rows may arrive arbitrarily late, so no watermark can safely evict per-record state. State that
grows with the number of records is therefore kept in stored tables rather than the state store.
"""
