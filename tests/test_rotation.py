import random

from spinlog.plans import cleaning, rotation
from tests.helpers import airplays, epoch


def _one_song(spark):
    rows = [("A", epoch("2016-05-02 01:00"), 1, "s", "t"), ("A", epoch("2016-05-02 03:00"), 2, "s", "t"),
            ("A", epoch("2016-05-02 09:00"), 3, "s", "t"), ("B", epoch("2016-05-02 05:00"), 4, "s", "t")]
    return cleaning.clean_plays(airplays(spark, rows))


def test_repeated_plays_stay_on_their_station(spark):
    got = rotation.repeated_plays(_one_song(spark)).collect()
    assert sorted(r.station for r in got) == ["A", "A", "A"]
    assert {r.plays_that_day for r in got} == {3}


def test_pair_gaps_and_means(spark):
    clean = _one_song(spark)
    hist = {(r.gap_hours, r.pairs) for r in rotation.pair_gap_histogram(clean).collect()}
    assert hist == {(2, 2), (6, 2), (8, 2)}
    mean = rotation.mean_pair_gap(rotation.pair_gap_histogram(clean)).first()
    assert abs(mean.mean_gap_hours - 16 / 3) < 1e-12 and mean.pairs == 6
    gap = rotation.min_repeat_gap(clean).first()
    assert gap.min_gap_s == 7200 and gap.repeats == 2 and abs(gap.mean_gap_hours - 4.0) < 1e-12


def test_gap_rounding_boundaries(spark):
    base = epoch("2016-05-02 00:00")
    for delta, hours in [(1799, 0), (1800, 1), (5399, 1), (5400, 2), (86399, 24)]:
        rows = [("A", base, 1, "s", "t"), ("A", base + delta, 2, "s", "t")]
        hist = rotation.pair_gap_histogram(cleaning.clean_plays(airplays(spark, rows))).collect()
        assert [(r.gap_hours, r.pairs) for r in hist] == [(hours, 2)], delta


def test_pair_gaps_match_brute_force(spark):
    rnd = random.Random(7)
    base = epoch("2016-05-02 00:00")
    rows, hd = [], 0
    for station in "AB":
        for song in "xyz":
            for day in range(2):
                for _ in range(rnd.randint(1, 6)):
                    hd += 1
                    rows.append((station, base + day * 86400 + rnd.randrange(86400), hd, song, "t"))
    clean = cleaning.clean_plays(airplays(spark, rows))
    plays = [(r.station, r.artist, r.day, r.epoch_s) for r in clean.collect()]
    expected = {}
    for p in plays:
        for q in plays:
            if p[:3] == q[:3] and p[3] != q[3]:
                g = int(abs(p[3] - q[3]) / 3600 + 0.5)
                key = (p[0], p[1], g)
                expected[key] = expected.get(key, 0) + 1
    got = {(r.station, r.artist, r.gap_hours): r.pairs
           for r in rotation.pair_gap_histogram(clean).collect()}
    assert got == expected


def test_repeated_plays_any_station_scope(spark):
    got = rotation.repeated_plays(_one_song(spark), scope="any").collect()
    assert sorted(r.station for r in got) == ["A", "A", "A", "B"]
    assert {r.plays_that_day for r in got} == {4}
