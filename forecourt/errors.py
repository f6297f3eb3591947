"""Exception types and helpers for classifying and reporting errors."""


class ForecourtError(Exception):
    """Base class of the errors raised by this library."""


class MissingDeliveryError(ForecourtError, FileNotFoundError):
    """The deliveries directory, or the directory for the requested period, does not exist."""


class DuplicateKeyError(ForecourtError):
    """A table contains duplicates of an id that must be unique."""


class CorruptArchiveError(ForecourtError):
    """An archived period contains rows that fail production validation."""


class ConcurrentWriteError(ForecourtError):
    """Another writer committed to the same directory first."""


class NotBuiltError(ForecourtError):
    """A table or view was read before any run had published it."""


class RefreshFailedError(ForecourtError):
    """A required step of a refresh failed. The message names the step."""


def summarize_error(error: BaseException) -> str:
    """Return a one-line summary for reports, omitting the plans and stack traces Spark appends."""
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"


def is_read_failure(error: BaseException) -> bool:
    """Return whether a Spark job failed because an input file could not be read."""
    return "FAILED_READ_FILE" in str(error)
