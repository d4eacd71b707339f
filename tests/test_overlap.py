import random

from spinlog.plans import cleaning, overlap
from tests.helpers import airplays


def test_overlap_lower_cases_songs(spark):
    rows = [("A", 1, 1, "Art", "x"), ("A", 2, 1, "ART", "X"), ("A", 3, 1, "Art", "y"),
            ("B", 1, 1, "art", "x"), ("B", 2, 1, "Art", "z"), ("B", 3, 1, "Art", "w"),
            ("B", 4, 1, "Art", "v")]
    out = overlap.station_overlap(cleaning.clean_plays(airplays(spark, rows))).collect()
    assert [(r.station_a, r.station_b, r.shared_songs, r.songs_a, r.songs_b, r.pct_a, r.pct_b)
            for r in out] == [("A", "B", 1, 2, 4, 50, 25)]


def test_overlap_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ABCDE"), i, 1, rnd.choice(["a", "A", "b"]), rnd.choice(["s", "S", "t", "u"]))
            for i in range(300)]
    clean = cleaning.clean_plays(airplays(spark, rows))
    songs = {}
    for r in clean.collect():
        songs.setdefault(r.station, set()).add((r.artist.lower(), r.title.lower()))
    expected = set()
    for a in songs:
        for b in songs:
            shared = len(songs[a] & songs[b])
            if a < b and shared:
                expected.add((a, b, shared, int(100 * shared / len(songs[a]) + 0.5),
                              int(100 * shared / len(songs[b]) + 0.5)))
    got = {(r.station_a, r.station_b, r.shared_songs, r.pct_a, r.pct_b)
           for r in overlap.station_overlap(clean).collect()}
    assert got == expected
