"""Readers, writers, schema conforming, verified copies and incremental loads."""
