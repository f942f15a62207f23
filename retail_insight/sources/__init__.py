"""Declared schemas, readers and writers for the raw marketplace tables."""
