"""Options and exceptions shared by all loads."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from starmart.functions.dates import CALENDAR_YEARS, Years, utc_now


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a single load.

    Attributes:
        strict: If true, any invalid record discards its whole source and any constraint violation
            aborts the load. If false, only the invalid rows are excluded. They are quarantined
            in both modes.
        run_at: The audit timestamp applied to everything the run writes.
        years: The years the date dimension must cover. Facts with dates not in the dimension are
            constraint violations.
        allow_empty: Whether a run may empty the sales fact table when no source has any records.
        allow_repeated_channels: Whether opinions may be loaded despite duplicate channel names.
        rows_per_task: The minimum number of sales lines per staging bucket or id range.
    """

    strict: bool = True
    run_at: datetime = field(default_factory=utc_now)
    years: Years = CALENDAR_YEARS
    allow_empty: bool = False
    allow_repeated_channels: bool = False
    rows_per_task: int = 1 << 17


class LoadAborted(RuntimeError):
    """Raised when a load aborts without committing. `offenders` counts the rows that caused it."""

    def __init__(self, message: str, n_rejected: int = 0) -> None:
        super().__init__(message)
        self.offenders = n_rejected


def abort_if_strict(n_rejected: int, options: LoadOptions) -> None:
    if n_rejected and options.strict:
        raise LoadAborted(
            f"{n_rejected} rows break a constraint; see the quarantine", n_rejected
        )
