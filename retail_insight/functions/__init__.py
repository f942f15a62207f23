"""Reusable column expressions and small numeric helpers."""
