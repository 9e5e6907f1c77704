"""Consolidation of all session feeds into the raw table that the models are built from."""

from __future__ import annotations

from practice_marts.ingest.numbering import get_last_load_number, read_loads_after
from practice_marts.ingest.pushes import PUSHED_SESSIONS
from practice_marts.ingest.text_import import IMPORTED_SESSIONS
from practice_marts.schemas import SESSIONS
from practice_marts.sources.table import Load
from practice_marts.sources.warehouse import RAW, Warehouse

# Nightly pulls are excluded because they duplicate pushed sessions. See the ``recovery`` module.
FEEDS = (PUSHED_SESSIONS, IMPORTED_SESSIONS)


def append_feeds_to_raw(warehouse: Warehouse) -> dict[str, int]:
    """Incrementally append each feed's new loads to the raw table, exactly once.

    Rows since removed from a feed by an erasure or restore are not appended. To roll back a load
    that was already appended, restore the raw table as well. Returns the appended row counts by
    feed name.
    """
    raw, row_counts = warehouse.table(RAW), {}
    for spec in FEEDS:
        feed = warehouse.table(spec)
        watermark = raw.last_load(spec.name) or 0
        if get_last_load_number(feed) > watermark:
            new_df = read_loads_after(feed, watermark).select(*SESSIONS.names)
            row_counts[spec.name] = raw.append(
                new_df, [Load(spec.name, get_last_load_number(feed))]
            )
    return row_counts
