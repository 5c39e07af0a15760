"""Exceptions for expected job failures, with user-facing messages."""


class NavloomError(Exception):
    """Base class for all navloom exceptions."""


class ValidationError(NavloomError, ValueError):
    """Raised when data violates a constraint that downstream stages depend on."""


class MissingInputError(NavloomError, FileNotFoundError):
    """Raised when a dataset or the warehouse is missing or incomplete."""


class ConfigurationError(NavloomError, RuntimeError):
    """Raised when a required setting or path is missing or invalid."""
