"""Idempotent job entry points that write to caller-supplied locations."""
