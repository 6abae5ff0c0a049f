"""Bring back bookings that quarantine kept out of the typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..layout import FEED_COLUMNS, LINEAGE_COLUMNS
from ..warehouse import TYPED, Warehouse
from .typed import QUARANTINE_COLUMNS, checked_rows, latest_bookings, with_values_emptied

EMPTIED = "emptied_values"


def recover_quarantined_bookings(wh: Warehouse, checked: DataFrame | None = None) -> DataFrame:
    """Add bookings to the typed table that it lacks only because of bad values; return the added rows.

    Each staged row with a bad value is read with just its bad values empty. Of a booking
    that the typed table lacks, the latest such row is added. No row of the typed table
    changes, so a second run adds nothing. The ``emptied_values`` table lists what was
    emptied, with load, line and column; the bad values of all other rows stay in
    ``quarantine/unrecovered``. Rows without a usable booking id are among those.
    ``checked`` may hold all of staging as a load has just parsed it (:func:`checked_rows`).

    The typed table is written last. A run that stops before can be repeated: it replaces
    what the stopped run noted about the same bookings.
    """
    store = wh.store
    checked = checked_rows(wh.staging(), wh.layout) if checked is None else checked
    failing = store.replace("failing_rows", with_values_emptied(checked, wh.layout))
    known = wh.typed().where("booking_id is not null").select("booking_id")
    missing = failing.where("booking_id is not null").join(known, "booking_id", "left_anti")
    added = store.replace("recovered_bookings", latest_bookings(missing, failing.count()))

    place = ["booking_id", *LINEAGE_COLUMNS]
    store.replace("quarantine/unrecovered", failing.join(added.select(*place), place, "left_anti")
                  .select(*LINEAGE_COLUMNS, F.inline("_failing")).select(*QUARANTINE_COLUMNS))
    emptied = added.select("booking_id", *LINEAGE_COLUMNS, F.inline("_failing"))
    earlier = store.read(EMPTIED, T.StructType([T.StructField(f.name, f.dataType) for f in emptied.schema]))
    store.replace(EMPTIED, earlier.join(added.select("booking_id"), "booking_id", "left_anti").unionByName(emptied))

    wh.fold_typed()
    store.change(TYPED, added.select(*FEED_COLUMNS))
    return added.select(*FEED_COLUMNS)
