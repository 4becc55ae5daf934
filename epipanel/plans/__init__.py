"""Batch jobs that build the analysis tables from raw reports and export the panel."""
