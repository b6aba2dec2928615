"""Parameters of a sync run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

UTC = dt.timezone.utc

# The key under which a run records its start time.
LAST_SYNC_KEY = "last_sync_completed_at"
# The key under which the walk root id is kept.
ROOT_KEY = "walk_root_folder_id"


def utc(ts: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO-8601 text."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


def iso_text(ts: dt.datetime) -> str:
    """Text form of a run time: yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00."""
    return utc(ts).isoformat()


@dataclass(frozen=True)
class SyncConfig:
    """Everything a run needs besides its tables.

    root_id: id of the walked folder; None reads it from the state table.
    prefix: path prefix put before every walked path.
    link_prefix: text put before a document id to make its source link.
    source_label: value of catalog_documents.source for synced rows.
    run_ts: the run's start time, stamped on staged rows and enqueued documents.
    strip_segments: leading path segments removed to make account-relative paths.
    priority: priority given to enqueued documents.
    account_scope: restrict the hierarchy steps to one account (None: all).
    """

    root_id: str | None = None
    prefix: str = "Clients"
    link_prefix: str = "https://files.example.invalid/file/"
    source_label: str = "GCS"
    run_ts: dt.datetime = field(default_factory=lambda: dt.datetime.now(UTC))
    strip_segments: int = 2
    priority: int = 2
    account_scope: str | None = None
    state_key: str = LAST_SYNC_KEY

    def with_(self, **kw) -> "SyncConfig":
        return replace(self, **kw)

    @property
    def ts(self) -> dt.datetime:
        return utc(self.run_ts)
