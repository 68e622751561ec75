"""Exceptions that callers are expected to handle."""


class ShelflineError(Exception):
    """Base class for all Shelfline errors."""


class LoadError(ShelflineError):
    """Data could not be fully loaded: a feed or column is missing, a value cannot be cast, or rows were lost."""

    def __init__(self, message: str, n_records: int = 0):
        super().__init__(message)
        self.n_records = n_records


class LateLoadError(LoadError):
    """A load arrived after newer loads were applied. Applying it out of order would corrupt the table's history."""


class QualityError(ShelflineError):
    """Loaded data failed a quality check and must not be published."""


class StorageError(ShelflineError):
    """A table, backup or folder is missing or in an invalid state for the operation."""
