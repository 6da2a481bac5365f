"""Idempotent batch jobs that run plans and write to a warehouse. Each is safe to rerun after an interruption."""
