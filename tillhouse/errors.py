"""Exception types that callers are expected to handle separately."""


class ValidationError(Exception):
    """The data failed validation. Retrying with the same data would fail the same way."""


class TableNotFoundError(LookupError):
    """The warehouse holds no table of that name."""


class ConcurrentPublishError(RuntimeError):
    """Another writer committed first, so this transaction is based on a stale snapshot."""
