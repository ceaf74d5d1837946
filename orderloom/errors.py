"""Exceptions raised by jobs."""


class OrderloomError(RuntimeError):
    """Base class of every error raised by this library."""


class ConfigurationError(OrderloomError):
    """The Spark session is missing configuration required by the job."""


class InvalidInputError(OrderloomError):
    """An input is missing, empty or unreadable, or lacks a required column."""


class RejectedRowsError(OrderloomError):
    """A job in strict mode found rows that would otherwise have been quarantined."""


class ExtractionError(OrderloomError):
    """A collection could not be fetched or failed validation."""


class MissingSnapshotError(OrderloomError):
    """A stage was started before its upstream stage had finished."""


class ConcurrentWriteError(OrderloomError):
    """Another writer published a snapshot first."""


class ModelConvergenceError(OrderloomError):
    """A model did not converge within the iteration limit."""
