"""Idempotent writers. Each can be retried after a failure without duplicating rows."""
