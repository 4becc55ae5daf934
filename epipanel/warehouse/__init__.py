"""Typed warehouse tables: a star schema keyed by ISO code and date, and the flat analysis table."""
