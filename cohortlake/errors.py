"""Exceptions raised by cohortlake."""


class MissingInput(FileNotFoundError):
    """A required table or column is missing. Not retryable."""


class HeldBack(RuntimeError):
    """The loaded tables failed reconciliation against staging and were not published."""


class TableReloadError(RuntimeError):
    """A database table could not be reloaded; its existing rows are unchanged."""
