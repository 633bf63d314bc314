"""Errors that stop a job before it publishes any output."""


class WayrankError(Exception):
    """Base class for this package's errors."""


class MissingInputError(WayrankError):
    """Raised when a required table, saved state or model is missing."""


class DataQualityError(WayrankError):
    """Raised when data violates a constraint that a job depends on."""
