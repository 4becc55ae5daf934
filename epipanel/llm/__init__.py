"""Operators that turn a raw text corpus into training data for a language model.

Nothing outside this subpackage depends on it. Its README lists the operators and their limits.
"""
