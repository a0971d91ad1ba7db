"""The result type returned by loads."""

from __future__ import annotations

from dataclasses import dataclass

from rowkeep.warehouse import Load, MergeCounts, Registration


@dataclass(frozen=True)
class LoadResult:
    """Metrics for one load. `files_left` counts files from this or an earlier load still in the landing folder."""

    load: Load
    registration: Registration
    rows_read: int = 0
    merged: MergeCounts = MergeCounts()
    rows_quarantined: int = 0
    files_loaded: int = 0
    files_rejected: int = 0
    files_left: int = 0

    def __str__(self) -> str:
        return (
            f"load {self.load.id} read {self.rows_read} rows, quarantined {self.rows_quarantined},"
            f" appended {self.merged.appended} versions and expired {self.merged.expired}"
        )
