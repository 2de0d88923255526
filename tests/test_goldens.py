"""Hand-sized goldens for the operators, on small rows built here (with odd rows)."""

import math

import pytest
from pyspark.sql import functions as F

from gridsleuth.functions import parse as P
from gridsleuth.operators import splits
from gridsleuth.operators.encoders import FirstSeenCodes, MultiHot, SortedCodes
from gridsleuth.operators.labels import class_name
from gridsleuth.operators.scaling import Standardizer, fit_mode
from gridsleuth.operators.sequences import MeanProfile, first_rows, sequence_length, sequences


def test_supply_key_rules(spark):
    ids = ["SUPPLY0042", "Supply42", "SUPPL_42", "SUPPLY", "SUPPLYX12", "SUPPLY 12", "SUPPLY-1", "", None, "N/A",
           "SUPPLY99999999999999999999", "SUPPLY00000000000000000000000007", "SUPPLY12\n"]
    df = spark.createDataFrame([(i,) for i in ids], "s string")
    got = [r[0] for r in df.select(P.supply_key("s")).collect()]
    assert got == [42, 42, 42, None, None, None, None, None, None, None, None, 7, None]


def test_decimal_comma_and_malformed(spark):
    vals = ["0,125", "2", "-0,012", "", None, "n.d.", "1.234,5", "ERR", "--", "0,5,1", "1.5", " 1,0"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    rows = df.select(P.decimal_comma("v").alias("x"), P.decimal_comma_malformed("v").alias("m")).collect()
    assert [r.x for r in rows] == [0.125, 2.0, -0.012, None, None, None, None, None, None, None, 1.5, None]
    assert [r.m for r in rows] == [False, False, False, False, False, True, True, True, True, True, False, True]


def test_timestamps_day_first(spark):
    vals = ["1/2/2023 3:04:05", "31/12/9999 00:00:00", "31/02/2023 10:00:00", "2023-05-01 10:00:00",
            "00/00/0000 00:00:00", "15/04/2024 06:30:60", "15/04/2024 24:00:00"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(P.parse_timestamp("v")).collect()]
    assert str(got[0]) == "2023-02-01 03:04:05" and got[1].year == 9999
    assert got[2:] == [None] * 5


def test_cyclic_datetime_example(spark):
    from gridsleuth.functions.cyclic import datetime_features
    df = spark.createDataFrame([("15/04/2024 06:30:15",)], "v string")
    r = df.select(*datetime_features(P.parse_timestamp("v"), "")).first()
    assert math.isclose(r.day_sin, 0.299363, abs_tol=1e-6) and math.isclose(r.day_cos, -0.954139, abs_tol=1e-6)
    assert math.isclose(r.minutes_day_sin, 0.991302, abs_tol=1e-6)
    assert math.isclose(r.minutes_day_cos, -0.131608, abs_tol=1e-6)
    assert math.isclose(r.dayofweek_sin, 0.0, abs_tol=1e-12) and math.isclose(r.dayofweek_cos, 1.0)


def test_encoders(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["b", "", "a", None, "B", "10", "2"])], "o int, c string")
    enc = SortedCodes.fit(df, "c")
    assert [r["c"] for r in enc.encode(df).orderBy("o").collect()] == [5, 0, 4, -1, 3, 1, 2]
    unseen = spark.createDataFrame([("a",), ("new",), (None,)], "c string")
    again = SortedCodes.from_state(enc.to_state())
    assert {r["c"]: r["n"] for r in again.encode(unseen, "n").collect()} == {"a": 4, "new": -1, None: -1}
    d2 = spark.createDataFrame([(i, v) for i, v in enumerate(["R", "A", "R", "N"])], "line_no int, m string")
    fs = FirstSeenCodes.fit(d2, "m")
    assert [r["m"] for r in fs.encode(d2).orderBy("line_no").collect()] == [0, 1, 0, 2]
    d3 = spark.createDataFrame([(0, "b,a,b"), (1, "")], "i int, w string")
    mh = MultiHot.fit(d3, "w")
    assert mh.vocabulary == ["", "a", "b"]
    assert [r[0] for r in d3.orderBy("i").select(mh.flags()).collect()] == [[0, 1, 1], [1, 0, 0]]


def test_codes_of_many_texts(spark):
    texts = spark.range(30000).select(F.col("id").cast("string").alias("t"), (-F.col("id")).alias("line_no")).repartition(7)
    want = {t: k for k, t in enumerate(sorted(str(i) for i in range(30000)))}
    assert {r["t"]: r["n"] for r in SortedCodes.fit(texts, "t").encode(texts, "n").collect()} == want
    first = FirstSeenCodes.fit(texts, "t").encode(texts, "n")
    assert all(int(r["t"]) == 29999 - r["n"] for r in first.collect())


def test_standardize_and_mode(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    s = Standardizer.fit(df, ["a", "b"])
    rows = s.transform(df).collect()
    assert [round(r.a, 6) for r in rows] == [-1.224745, 0.0, 1.224745] and [r.b for r in rows] == [0.0] * 3
    m = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    assert fit_mode(m, "s") == "a"


def test_sequences_goldens(spark):
    rows = [(1, 1, [1.0]), (2, 1, [1.0]), (2, 2, [2.0]), (2, 3, [3.0])] + [(3, i, [float(i)]) for i in range(1, 5)]
    df = spark.createDataFrame(rows, "supply_key long, line_no long, x array<double>")
    keys = df.select("supply_key").distinct()
    assert sequence_length(df, keys).first()["L"] == 2
    top = first_rows(df, 2, salt_buckets=3)
    seq = {r.supply_key: (r.n_steps, r.sequence) for r in sequences(top, 2, 1).collect()}
    assert seq == {1: (1, [[1.0], [0.0]]), 2: (2, [[1.0], [2.0]]), 3: (2, [[1.0], [2.0]])}
    prof = MeanProfile.fit(top, keys, 2, 1)
    assert prof.profile == [[1.0], [4.0 / 3]]
    err = {r.supply_key: r.rec_error for r in prof.errors(top).collect()}
    assert math.isclose(err[1], (0 + 4 / 3) / 2) and math.isclose(err[2], (0 + 2 / 3) / 2)


def test_split_quotas_and_weights(spark):
    labels = spark.createDataFrame([(i, 0) for i in range(5)] + [(i, 1) for i in range(5, 10)] +
                                   [(i, 2) for i in range(10, 100)], "supply_key long, cluster int")
    h = splits.stratified_holdout(labels)
    counts = {r.cluster: r["count"] for r in h.where(F.col("split") == "test").groupBy("cluster").count().collect()}
    assert counts == {0: 2, 1: 2, 2: 36}
    assert sorted(r.supply_key for r in splits.stratified_holdout(labels.repartition(7)).where(
        F.col("split") == "test").collect()) == sorted(r.supply_key for r in h.where(F.col("split") == "test").collect())
    one = spark.createDataFrame([(i, 2) for i in range(90)], "supply_key long, cluster int")
    sizes = {r.split: r["count"] for r in splits.train_val_test(one).groupBy("split").count().collect()}
    assert sizes == {"train": 54, "val": 24, "test": 12}
    k = splits.stratified_kfold(labels, 4)
    per = k.groupBy("cluster", "fold").count().collect()
    for c, n in ((0, 5), (1, 5), (2, 90)):
        assert sorted(r["count"] for r in per if r.cluster == c) in ([n // 4] * (4 - n % 4) + [n // 4 + 1] * (n % 4),)
    w = spark.createDataFrame([(0, 0)] * 2 + [(0, 1)] * 2 + [(0, 2)] * 36, "fold int, cluster int")
    w = w.unionByName(spark.createDataFrame([(1, 0)], "fold int, cluster int"))
    got = {(r.fold, r.cluster): round(r.weight, 6) for r in splits.balanced_weights(w, 2).collect()}
    assert got[(1, 0)] == 6.666667 and got[(1, 2)] == 0.37037


def test_class_name_of_null_is_null(spark):
    df = spark.createDataFrame([(None,), (0,), (2,)], "c int")
    assert [r[0] for r in df.select(class_name("c")).collect()] == [None, "Anomalia", "Regolare"]


def test_three_way_split_quotas_and_fallback(spark):
    # 5 / 5 / 90 keys: hold out 2 / 2 / 36, then ceil(0.33 * 40) = 14 test keys by largest remainder.
    labels = spark.createDataFrame([(i, 0) for i in range(5)] + [(i, 1) for i in range(5, 10)] +
                                   [(i, 2) for i in range(10, 100)], "supply_key long, cluster int")
    s = splits.train_val_test(labels)
    got = {(r.split, r.cluster): r["count"] for r in s.groupBy("split", "cluster").count().collect()}
    assert got == {("train", 0): 3, ("train", 1): 3, ("train", 2): 54, ("val", 0): 1, ("val", 1): 1,
                   ("val", 2): 24, ("test", 0): 1, ("test", 1): 1, ("test", 2): 12}
    again = splits.train_val_test(labels.repartition(5))
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))
    # 3 / 3 / 94 keys: the held-out part has one key of classes 0 and 1, so its split is unstratified.
    small = spark.createDataFrame([(i, 0) for i in range(3)] + [(i, 1) for i in range(3, 6)] +
                                  [(i, 2) for i in range(6, 100)], "supply_key long, cluster int")
    s2 = splits.train_val_test(small)
    sizes = {r.split: r["count"] for r in s2.groupBy("split").count().collect()}
    assert sizes == {"train": 60, "val": 26, "test": 14}
    held = {r.cluster: r["count"] for r in s2.where(F.col("split") != "train").groupBy("cluster").count().collect()}
    assert held == {0: 1, 1: 1, 2: 38}
    assert s2.select("supply_key").distinct().count() == 100
