"""Exceptions raised when a load rejects its input."""


class LoadError(Exception):
    """A load rejected its input. The target table is left unchanged."""


class MissingTableError(LoadError, KeyError):
    """The requested table was not found in the directory."""


class SchemaError(LoadError):
    """A declared column is missing from the source or has a different data type."""


class ConstraintError(LoadError):
    """Rows violate a not-null, unique key or foreign key constraint."""


class RejectedRecordsError(LoadError):
    """A strict load found CSV records that would otherwise be quarantined."""


class MissingFilesError(LoadError):
    """A delivery is missing files listed in its manifest. `missing` lists them by table."""

    def __init__(self, folder: str, missing: dict[str, list[str]]):
        details = "; ".join(
            f"{table}: {', '.join(files)}" for table, files in missing.items()
        )
        super().__init__(f"{folder} lacks the files of {details}")
        self.missing = missing


class ForeignStreamError(LoadError):
    """A table received batches from a different stream than the one that populated it."""
