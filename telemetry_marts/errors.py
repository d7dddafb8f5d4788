"""Exceptions for failures that the user can act on."""


class MartsError(Exception):
    """Base class for this library's exceptions."""


class UsageError(MartsError, ValueError):
    """A job received an invalid name, setting or combination of options."""


class FeedError(MartsError):
    """A feed is missing or does not match its declared schema."""


class MissingTableError(MartsError):
    """A job requires a saved table that has not been written."""


class RefreshStopped(MartsError):
    """A full refresh stopped before all tables were written; it can be resumed."""
