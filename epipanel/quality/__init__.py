"""Data quality checks for the inputs and the effects of the cleaning rules."""
