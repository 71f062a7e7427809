"""Exceptions raised by hostmart jobs."""


class HostmartError(Exception):
    """Base class for all exceptions raised by this package."""


class MissingColumnsError(HostmartError):
    """A source is missing columns required by its target table."""


class LoadRefusedError(HostmartError):
    """A load would violate the target table's key constraint; nothing was written."""


class TableNotFoundError(HostmartError):
    """A table was read before it was ever published."""


class ConcurrentWriteError(HostmartError):
    """Another job published the table while this one was preparing its own write."""


class InconsistentWarehouseError(HostmartError):
    """Tables that must be read together were built from different versions of the raw layer."""


class BuildFailedError(HostmartError):
    """One or more models failed to build. Their tables and those of downstream models are left unchanged."""

    def __init__(self, failed: dict[str, BaseException], skipped: list[str]) -> None:
        reasons = "; ".join(f"{name} failed: {error}" for name, error in failed.items())
        super().__init__(
            f"{reasons}; not built because of that: {', '.join(sorted(skipped)) or 'nothing'}"
        )
        self.failed = failed
        self.skipped = skipped
