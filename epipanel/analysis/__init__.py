"""Descriptive analyses of whether future case rates are lower at higher vaccination coverage."""
