"""Small input builders for tests."""

from __future__ import annotations

import datetime as dt

from spinlog.sources.tables import AIRPLAYS


def epoch(text: str) -> int:
    """Epoch seconds of 'YYYY-MM-DD HH:MM[:SS]' read as UTC."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return int(dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc).timestamp())


def airplays(spark, rows):
    """Airplay rows from (station, epoch_s, human_date, artist, title[, all_artists]) tuples.

    Calendar parts are filled with zeros; no analysis under test reads them.
    """
    full = []
    for r in rows:
        station, e, hd, artist, title = r[:5]
        all_artists = r[5] if len(r) > 5 else artist
        full.append((station, e, hd, 0, 0, 0, 0, 0, artist, all_artists, title))
    return spark.createDataFrame(full, AIRPLAYS)
