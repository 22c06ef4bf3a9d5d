"""Course-enrollment analytics on Apache Spark."""

from rollbook.errors import (
    MasterChangedError,
    MissingColumnsError,
    NoMasterError,
    NotConvergedError,
    NotPublishedError,
    RollbookError,
)
from rollbook.settings import Settings

__all__ = [
    "MasterChangedError",
    "MissingColumnsError",
    "NoMasterError",
    "NotConvergedError",
    "NotPublishedError",
    "RollbookError",
    "Settings",
]
