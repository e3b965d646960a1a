"""Exceptions raised by jobs for data errors."""

from py4j.protocol import Py4JJavaError


class CabstandError(Exception):
    """Base class for this package's exceptions."""


class SourceError(CabstandError):
    """An input is missing or does not have the expected format."""


class RowCountMismatch(CabstandError):
    """A target's row count does not match the number of rows written to it."""


class MonthsFailed(CabstandError):
    """Some months failed to load; all the others loaded successfully."""

    def __init__(self, failures: dict[str, BaseException]):
        super().__init__(f"could not load {', '.join(sorted(failures))}")
        self.failures = failures


def summarise_error(error: BaseException) -> str:
    """Return a one-line error summary, using the root cause for JVM exceptions."""
    if not isinstance(error, Py4JJavaError):
        return str(error).strip().partition("\n")[0] or type(error).__name__
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.toString().partition("\n")[0]
