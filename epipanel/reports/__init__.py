"""Descriptive reports per location and per continent."""
