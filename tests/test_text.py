import random

from pyspark.sql import functions as F

from spinlog.functions.text import normalize
from spinlog.operators.prefix import running_total_before
from spinlog.plans import text


def _lines(spark, lines, station="A"):
    rows = [(i, 1, station, None, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "line_id bigint, note_id bigint, station string, posted_at timestamp, line_no int, line string")


def test_normalize_follows_ascii_rules(spark):
    got = spark.range(1).select(normalize(F.lit("  Café it's a_b x-y\t"))).first()[0]
    assert got == "caf its ab xy"


def test_tokens_positions_and_counts(spark):
    lines = _lines(spark, ["Café it's a_b x-y", "", " \t ", "The  the\tTHE."])
    toks = text.tokenize_lines(text.normalize_lines(lines)).collect()
    assert [(r.line_id, r.position, r.token) for r in toks] == [
        (0, 0, "caf"), (0, 1, "its"), (0, 2, "ab"), (0, 3, "xy"),
        (3, 0, "the"), (3, 1, "the"), (3, 2, "the")]
    top = text.top_words(lines, 2).collect()
    assert [(r.rank, r.word, r.occurrences) for r in top] == [(1, "the", 3), (2, "ab", 1)]


def test_line_stats(spark):
    got = text.line_stats(_lines(spark, ["a", "", " ", "\t ", " b "])).first()
    assert (got.lines, got.empty_lines, got.blank_lines) == (5, 1, 2)


def test_first_words_match_sorting(spark):
    rnd = random.Random(5)
    words = ["b", "a", "a\tb", "Z", "é", "!x", "a"]
    lines = [" ".join(rnd.choice(words) for _ in range(rnd.randint(0, 4))) for _ in range(40)]
    got = [(r.rank, r.token) for r in text.first_words(_lines(spark, lines)).orderBy("rank").collect()]
    tokens = sorted((t for line in lines for t in line.split(" ") if t), key=lambda s: s.encode())
    assert got == list(enumerate(tokens[:len(lines)], start=1))


def test_running_total_matches_cumsum(spark):
    rows = [(f"k{i:03d}", i % 7) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    got = {r.k: r.before for r in running_total_before(df, "k", "v", partitions=5).collect()}
    total, expected = 0, {}
    for k, v in sorted(rows):
        expected[k] = total
        total += v
    assert got == expected


def test_row_number_within_matches_sorting(spark):
    from spinlog.operators.prefix import row_number_within
    rnd = random.Random(9)
    rows = [(rnd.choice(["A", "A", "A", "B", "C"]), f"s{i:03d}", rnd.randint(1, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, s string, v bigint")
    got = {(r.g, r.s): r.rank for r in
           row_number_within(df, ["g"], [F.col("v").desc(), F.col("s").asc()], partitions=7).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        expected.update({(g, r[1]): i for i, r in enumerate(ordered, start=1)})
    assert got == expected
