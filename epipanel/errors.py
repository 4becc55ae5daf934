"""Exceptions raised for expected job failures."""


class EpipanelError(Exception):
    """Base class of every error raised by this package."""


class MissingColumnsError(EpipanelError):
    """Raised when an input is missing a required column."""


class MalformedInputError(EpipanelError):
    """Raised when a strict read encounters a line that cannot be parsed."""


class UnsafeWriteError(EpipanelError):
    """Raised when a write is rejected because it would destroy or shadow other data."""


class KeyViolationError(EpipanelError):
    """Raised when a table violates a primary key or foreign key constraint."""


class ConvergenceError(EpipanelError):
    """Raised when an iterative estimator fails to converge."""
