"""Runnable jobs: each reads the raw tables under a folder and composes operators."""
