import math
import random

import numpy as np
from pyspark.sql import functions as F

from spinlog.plans import examples as ex


def _confusion(spark, tp, fp, fn, tn):
    rows = [(1.0, 1.0)] * tp + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(0.0, 0.0)] * tn
    return spark.createDataFrame(rows, "label double, prediction double")


def _points(spark, n=200, d=3, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rnd.choice([-1.0, 0.0, 1.0]) for _ in range(d)]
        y = 1.0 if x[0] + 0.5 * x[1] + rnd.gauss(0, 0.3) > 0 else 0.0
        rows.append((i, y, x))
    return rows, spark.createDataFrame(rows, "line_id bigint, label double, features array<double>")


def test_seeded_split_ignores_partitioning(spark):
    df = spark.range(500).withColumnRenamed("id", "line_id")
    a = ex.seeded_split(df.repartition(7)).collect()
    b = ex.seeded_split(df.coalesce(1)).collect()
    assert sorted(a) == sorted(b)
    assert all(0 <= r.u < 1 and r.in_train == (r.u < 0.7) for r in a)


def test_phishing_labels(spark):
    lines = spark.createDataFrame([(0, "having_IP_Address,b,verdict"), (1, "1,0,1"), (2, "1,-1,0"),
                                   (3, "0,1,-1"), (4, "having_IP_Address,b,verdict")],
                                  "line_id bigint, line string")
    got = [(r.line_id, r.label, r.features) for r in ex.phishing_examples(lines).orderBy("line_id").collect()]
    assert got == [(1, 1.0, [1.0, 0.0]), (2, 0.0, [1.0, -1.0]), (3, 0.0, [0.0, 1.0])]


def test_click_lines_quarantine(spark):
    header = "event_ref,fraud," + ",".join(f"m{i}" for i in range(50))
    good = "e1,1," + ",".join("1.5" for _ in range(50))
    rows = [(0, "train", header), (1, "train", good), (2, "train", header),
            (3, "train", "e2,1," + ",".join("1" for _ in range(49))),
            (4, "train", "e3,2," + ",".join("1" for _ in range(50))),
            (5, "train", "e4,0,," + ",".join("1" for _ in range(49)))]
    lines = spark.createDataFrame(rows, "line_id bigint, file string, line string")
    assert [r.line_id for r in ex.click_examples(lines).collect()] == [1]
    assert sorted(r.line_id for r in ex.malformed_click_lines(lines).collect()) == [3, 4, 5]
