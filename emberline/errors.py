"""Exceptions that abort a job before it modifies a table."""


class EmptyBatchError(ValueError):
    """A batch that must contain rows is empty."""


class InvalidRecordError(ValueError):
    """A record violates its schema, so the whole batch is rejected."""


class KeyConflictError(ValueError):
    """A key is null, is duplicated or already exists."""


class ScorerError(RuntimeError):
    """A scorer failed, or did not return one complete result per row."""


class ConcurrentWriteError(RuntimeError):
    """Another run modified a table while this one was writing to it."""


class StagingError(RuntimeError):
    """Rows could not be loaded into a database exactly once."""


class ConvergenceError(RuntimeError):
    """A model did not converge within the maximum number of iterations."""
