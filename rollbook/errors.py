"""Exceptions with actionable, user-facing messages."""

from collections.abc import Iterable


class RollbookError(Exception):
    """Base class for all rollbook exceptions."""


class MissingColumnsError(RollbookError):
    """Raised when an export is missing columns required to compute any metric."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(
            f"the export lacks required columns: {', '.join(self.columns)}"
        )


class NoMasterError(RollbookError):
    """Raised when there is no usable export to report on."""


class NotPublishedError(RollbookError):
    """Raised when a versioned directory has no complete version yet."""


class MasterChangedError(RollbookError):
    """A stream's stored state stems from another master, or from other settings."""


class NotConvergedError(RollbookError):
    """Raised when model fitting does not converge within its tolerance."""
