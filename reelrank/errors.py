"""Exceptions raised by jobs to avoid publishing incorrect or partial results."""


class ReelrankError(Exception):
    """Base class for all errors raised by this package."""


class ConfigurationError(ReelrankError):
    """The Spark session is missing a setting that the job requires."""


class MissingInputError(ReelrankError):
    """A required file or stored table does not exist."""


class AmbiguousInputError(ReelrankError):
    """Multiple files match the same input."""


class EmptyInputError(ReelrankError):
    """The input has no valid records, so the last successful output is left in place."""


class MalformedLineError(ReelrankError):
    """A line read in strict mode does not match the expected format."""


class StateMismatchError(ReelrankError):
    """Persisted state was created with a different input, parameters or job type."""
