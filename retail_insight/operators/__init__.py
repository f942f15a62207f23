"""The analyses, each a DataFrame-to-DataFrame function."""
