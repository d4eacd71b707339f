from pyspark.sql import functions as F

from spinlog.plans import cleaning
from tests.helpers import airplays, epoch


def test_slot_keeps_lowest_human_date(spark):
    raw = airplays(spark, [("A", 100, 1, "x", "t"), ("A", 100, 2, "y", "t"), ("A", 200, 2, "x", "t")])
    got = sorted((r.epoch_s, r.human_date) for r in cleaning.clean_plays(raw).collect())
    assert got == [(100, 1), (200, 2)]


def test_ties_go_to_lowest_artist_then_title_nulls_first(spark):
    raw = airplays(spark, [("A", 100, 5, "b", "t"), ("A", 100, 5, "a", "u"), ("A", 100, 5, "a", "s"),
                           ("A", 200, 5, "b", "t"), ("A", 200, 5, None, "t")])
    winners = {r.epoch_s: (r.artist, r.title) for r in cleaning.slot_winners(raw).collect()}
    assert winners == {100: ("a", "s"), 200: (None, "t")}
    # The null-artist winner empties slot 200 instead of letting "b" take it.
    clean = cleaning.clean_plays(raw).collect()
    assert [(r.epoch_s, r.artist, r.title) for r in clean] == [(100, "a", "s")]


def test_blank_after_trimming_spaces_is_dropped_and_quarantined(spark):
    raw = airplays(spark, [("A", 1, 1, "  ", "t"), ("A", 2, 1, "x", ""), ("A", 3, 1, " x ", " t")])
    clean = cleaning.clean_plays(raw).collect()
    assert [(r.artist, r.title) for r in clean] == [(" x ", " t")]
    assert cleaning.quarantined_plays(raw).count() == 2


def test_clean_columns_and_utc_day(spark):
    e = epoch("2016-03-01 23:59:59")
    clean = cleaning.clean_plays(airplays(spark, [("A", e, 1, "x", "t")]))
    assert clean.columns == cleaning.CLEAN_COLUMNS
    row = clean.first()
    assert str(row.day) == "2016-03-01"
    assert clean.select(F.unix_seconds("aired_at")).first()[0] == e


def test_cleaning_is_idempotent(spark, sf0001):
    from spinlog.jobs.playlog import airplays as raw_table
    clean = cleaning.clean_plays(raw_table(spark, sf0001))
    again_raw = clean.select("station", F.col("epoch_s").cast("int").alias("epoch_s"), "human_date",
                             *[F.lit(0).alias(c) for c in ("year", "month", "day", "hour", "minute")],
                             "artist", "all_artists", "title")
    again = cleaning.clean_plays(again_raw)
    assert sorted(clean.collect()) == sorted(again.collect())


def test_collision_law(spark, sf0001):
    from spinlog.jobs.playlog import airplays as raw_table
    rows = cleaning.timestamp_collisions(raw_table(spark, sf0001))
    slots = rows.select("station", "epoch_s", "slot_rows").distinct()
    assert slots.agg(F.sum("slot_rows")).first()[0] == rows.count()
    assert rows.filter(F.col("slot_rows") < 2).count() == 0
