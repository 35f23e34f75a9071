"""Row numbering and row alignment: exact, independent of input layout, and skew-safe."""

import random

import pytest
from pyspark.sql import functions as F

from modelwright.operators.align import align_by_key, align_by_position
from modelwright.operators.pandas_models import running_count
from modelwright.operators.sequence import number_rows


def skewed(spark, n=4000):
    # Made-up rows: one name holds half of them, nulls and repeated (id, value) pairs included.
    rows = []
    for i in range(n):
        name = "hot" if i % 2 == 0 else (None if i % 17 == 0 else f"n{i % 23}")
        value = None if i % 13 == 0 else (i * 7919) % 1000
        rows.append((i // 3, name, value))
    return spark.createDataFrame(rows, "id bigint, name string, value bigint")


def brute_numbers(rows, group):
    def key(r):
        return (r[0], (r[2] is not None, r[2] if r[2] is not None else 0))
    out, groups = {}, {}
    for r in rows:
        groups.setdefault(r[1] if group else 0, []).append(r)
    for g, members in groups.items():
        for i, r in enumerate(sorted(members, key=key), 1):
            out.setdefault((r[0], r[1], r[2]), []).append(i)
    return {k: sorted(v) for k, v in out.items()}


def collect_numbers(df, col):
    out = {}
    for r in df.collect():
        out.setdefault((r.id, r.name, r.value), []).append(r[col])
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("partitions", [1, 7])
def test_number_rows_in_groups_matches_brute_force(spark, partitions):
    df = skewed(spark).repartition(partitions)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = number_rows(df, [F.col("id"), F.col("value").asc_nulls_first()], ["name"], name="nth")
        assert collect_numbers(got, "nth") == brute_numbers([tuple(r) for r in df.collect()], group=True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_hot_group_spans_several_partitions(spark):
    from modelwright.operators.sequence import sorted_partitions

    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pinned = sorted_partitions(skewed(spark), [F.col("id")], ["name"])
        parts = pinned.filter(F.col("name") == "hot").select("__seq_pid").distinct().count()
        assert parts > 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_count_with_pandas_matches_brute_force(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        df = skewed(spark)
        got = running_count(df, "name", [F.col("id"), F.col("value").asc_nulls_first()], name="nth")
        assert collect_numbers(got, "nth") == brute_numbers([tuple(r) for r in df.collect()], group=True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_align_by_key_keeps_receiving_rows_and_nulls_missing_partners(spark):
    # Made-up receiving ids {1, 2} and other ids {1, 9}.
    left = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (2, "b", 20)], "id bigint, name string, value bigint")
    right = spark.createDataFrame([(1, 5), (9, 7)], "id bigint, value bigint")
    out = align_by_key(left, right, ["id"], {"value": F.col("value") + F.col("other_value")})
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "a", 15), (2, "b", None), (2, "b", None)]


def test_align_by_key_rejects_repeated_key(spark):
    left = spark.createDataFrame([(1, 10)], "id bigint, value bigint")
    right = spark.createDataFrame([(1, 5), (1, 6), (3, 1)], "id bigint, value bigint")
    with pytest.raises(Exception, match="not unique"):
        align_by_key(left, right, ["id"], {"value": F.col("value") + F.col("other_value")}).collect()


def test_align_by_position_ignores_layout(spark):
    rows = [(i, f"n{i % 5}", None if i % 7 == 0 else i * 3) for i in range(300)]
    left = spark.createDataFrame(rows, "id bigint, name string, value bigint")
    right = spark.createDataFrame([(i, i) for i in range(250)], "id bigint, value bigint")
    order = [F.col("id"), F.col("value").asc_nulls_first()]
    first = align_by_position(left, order, right, [F.col("id")], {"value": F.col("value") + F.col("other_value")},
                              keep=["id", "value"])
    shuffled = align_by_position(left.orderBy(F.rand(3)).repartition(5), order, right.orderBy(F.desc("id")),
                                 [F.col("id")], {"value": F.col("value") + F.col("other_value")}, keep=["id", "value"])
    expected = sorted((i, None if (i % 7 == 0 or i >= 250) else i * 3 + i) for i in range(300))
    assert sorted(map(tuple, first.collect())) == expected
    assert sorted(map(tuple, shuffled.collect())) == expected


def test_identical_rows_spread_over_partitions(spark):
    from modelwright.operators.sequence import sorted_partitions

    # Made-up rows: one row repeated 3000 times among 1000 others.
    rows = [(7, "same", 1)] * 3000 + [(i, f"n{i}", i) for i in range(1000)]
    df = spark.createDataFrame(rows, "id bigint, name string, value bigint").repartition(4)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pinned = sorted_partitions(df, [F.col("id"), F.col("value")], ["name"])
        parts = pinned.filter(F.col("name") == "same").select("__seq_pid").distinct().count()
        assert parts > 1
        numbered = number_rows(df, [F.col("id"), F.col("value")], ["name"], name="nth")
        same = sorted(r.nth for r in numbered.filter(F.col("name") == "same").collect())
        assert same == list(range(1, 3001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_total_matches_brute_force(spark):
    from modelwright.operators.windows import with_running_total

    # Made-up rows: one group holds half of them, a null group, weights of both signs.
    rows = [("hot" if i % 2 == 0 else (None if i % 11 == 0 else f"g{i % 7}"), i, (i * 37) % 9 - 4)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, t bigint, w int").repartition(5)
    expected, running = {}, {}
    for grp, t, w in sorted(rows, key=lambda r: r[1]):
        running[grp] = running.get(grp, 0) + w
        expected[(grp, t)] = running[grp]
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_running_total(df, "w", [F.col("t")], ["grp"], "total")
        assert {(r.grp, r.t): r.total for r in got.collect()} == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(("partitions", "split"), [("1", True), ("7", True), ("7", False)])
def test_lags_and_ranks_match_brute_force_in_split_groups(spark, partitions, split):
    """Groups larger than a partition, tiny ones, null names, and values tied across partitions."""
    from modelwright.operators.windows import with_lags, with_rank

    rng = random.Random(5)
    rows = [(k, rng.choice(["hot"] * 8 + ["a", "b", None]), rng.choice([None, 1, 1, 1, 2, 3])) for k in range(300)]
    rows += [(k, f"own{k}", k) for k in range(300, 310)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = spark.createDataFrame(rows, "id long, name string, value long").repartition(3)
        lagged = with_lags(df, [F.col("id")], ["name"], "value", 2, split=split)
        got = sorted((tuple(r) for r in with_rank(lagged, "value", ["name"], split=split).collect()), key=lambda r: r[0])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = []
    for k, name, value in rows:
        own = [v for i, n, v in rows if n == name and i < k]
        low = lambda v: -1 if v is None else v
        rank = 1 + sum(n == name and low(v) < low(value) for _, n, v in rows)
        want.append((k, name, value, own[-1] if own else None, own[-2] if len(own) > 1 else None, rank))
    assert got == want


def test_only_groups_beyond_an_even_share_are_split(spark):
    from modelwright.operators.windows import by_group_size

    # Made-up rows: a large named group, a large group without a name, and one at exactly an even share.
    rows = [(k, "hot" if k < 40 else None if k < 70 else "even" if k < 80 else f"own{k % 7}") for k in range(100)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        whole, large = by_group_size(spark.createDataFrame(rows, "id long, name string").repartition(3), ["name"])
        assert sorted(tuple(r) for r in large.collect()) == rows[:70]
        assert sorted(tuple(r) for r in whole.collect()) == rows[70:]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
