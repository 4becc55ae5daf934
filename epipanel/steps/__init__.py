"""Standalone cleaning, join and derivation steps, for inspecting each step's effect in isolation."""
