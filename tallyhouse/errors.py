"""Custom exceptions raised by jobs."""


class DataQualityError(ValueError):
    """Raised when data violates an enforced quality rule."""


class MissingSnapshotError(LookupError):
    """Raised when a cumulative table lacks the snapshot that an incremental load depends on."""
