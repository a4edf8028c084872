"""Exceptions raised when a job rejects its input. A missing file raises the built-in FileNotFoundError."""


class TillhouseError(Exception):
    """Base class for all tillhouse errors."""


class UsageError(TillhouseError, ValueError):
    """An argument or setting is missing or invalid."""


class MissingColumnsError(TillhouseError):
    """A source file is missing a column required by its feed."""


class NoValidOrdersError(TillhouseError):
    """No orders passed validation for a process date."""


class MergeKeyError(TillhouseError):
    """The merge source contains duplicate or null keys."""


class ConcurrentWriteError(TillhouseError):
    """Another job changed a table while this one was writing to it."""


class InvalidModelError(TillhouseError):
    """A segmentation model is incomplete, contains invalid numeric values, or was trained on different features."""


class TrainingDataError(TillhouseError):
    """The feature table cannot support the requested number of clusters."""
