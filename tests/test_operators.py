import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldbook.operators.components import with_component
from fieldbook.operators.dedup import first_per_key
from fieldbook.operators.joins import semi_join, anti_join, lookup
from fieldbook.operators.ranking import mean_and_median, with_ranks
from fieldbook.operators.sequences import Series
from fieldbook.runtime import configured
from tests.support import assert_same_rows, get_executed_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_lookup_null_safe_matching_is_opt_in(spark):
    df = spark.createDataFrame([(0,), (0,), (1,), (None,)], "key bigint")
    lookup_df = spark.createDataFrame(
        [(0, "zero"), (None, "null")], "key bigint, label string"
    )
    assert_same_rows(
        lookup(df, lookup_df, ["key"]),
        [(0, "zero"), (0, "zero"), (1, None), (None, None)],
    )
    null_safe_df = lookup(df, lookup_df, ["key"], "inner", nulls_match=True)
    assert_same_rows(null_safe_df, [(0, "zero"), (0, "zero"), (None, "null")])
    assert_same_rows(semi_join(df, lookup_df, ["key"]), [(0,), (0,)])
    assert_same_rows(anti_join(df, lookup_df, ["key"]), [(1,), (None,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_enables_aqe_skew_join_unlike_plain_join(spark, how):
    ids_df = spark.range(60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 7, nullif(id, 1)) AS key", "hash(id) AS load"
    )
    lookup_df = skewed_df.groupBy("key").count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, NO_BROADCAST | skew_conf):
        assert "skew=true" in get_executed_plan(
            lookup(skewed_df, lookup_df, ["key"], how).groupBy("key").sum()
        )
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(lookup_df, "key", how).groupBy("key").sum()
        )


def test_first_per_key_reduces_groups_before_shuffle(spark):
    df = spark.createDataFrame(
        [(1, 5), (1, None), (None, 2), (None, 3), (None, 3)], "key int, value int"
    )
    deduplicated_df = first_per_key(df, ["key"], [F.desc_nulls_last("value")])
    assert "Partial" in get_executed_plan(deduplicated_df).split("Exchange")[-1]
    assert_same_rows(deduplicated_df, [(1, 5), (None, 3)])


@pytest.mark.parametrize("segment_width", [1, 5, 40, 1000])
def test_series_results_are_independent_of_segment_width(spark, segment_width):
    rng = random.Random(segment_width)
    groups = {
        key: [
            (position, rng.randint(-9, 9))
            for position in sorted(rng.sample(range(300), size))
        ]
        for key, size in (("hot", 200), ("sparse", 12), ("single", 1), (None, 30))
    }
    rows = [(key, *row) for key, group in groups.items() for row in group]
    df = spark.createDataFrame(rows, "key string, at int, n int")
    series = Series(["key"], ["at"], F.floor(F.col("at") / segment_width))
    result_df = series.with_preceding(
        series.with_running_total(df, "n", "total"), F.col("n"), 3, "earlier"
    )
    expected = []
    for key, group in groups.items():
        values = [n for _, n in group]
        for index, (position, n) in enumerate(group):
            expected.append(
                (
                    key,
                    position,
                    n,
                    sum(values[: index + 1]),
                    *(values[:index][::-1] + [None] * 3)[:3],
                )
            )
    assert_same_rows(
        [(*row[:-1], *row.earlier) for row in result_df.collect()], expected
    )


def test_ranks_put_nulls_first_and_leave_gaps_after_ties(spark):
    rng = random.Random(0)
    values = [
        None,
        0.0,
        -0.0,
        1e-300,
        -1e300,
        1e300,
        1.0,
        1.0000000001,
        -1.0,
        *(rng.gauss(0, 2) for _ in range(40)),
    ]
    rows = [
        (group, row_id, rng.choice(values), rng.choice([None, 1, 2]))
        for group in "ab"
        for row_id in range(150)
    ]

    def compute_rank(row, col_index):
        partition_values = [other[col_index] for other in rows if other[0] == row[0]]
        return (
            1
            if row[col_index] is None
            else 1
            + sum(value is None or value < row[col_index] for value in partition_values)
        )

    df = spark.createDataFrame(rows, "part string, id int, x double, y int")
    ranked_df = with_ranks(df, "id", {"by_x": "x", "by_y": "y"}, within=["part"])
    assert_same_rows(
        ranked_df, [(*row, compute_rank(row, 2), compute_rank(row, 3)) for row in rows]
    )


def test_mean_and_median(spark):
    rng = random.Random(0)
    groups = {
        size: rng.choices([0, 1, 2, 3, 10**6, -4], k=size) for size in range(1, 30)
    }
    value_counts = [
        (key, *value_count)
        for key, values in groups.items()
        for value_count in Counter(values).items()
    ]
    result_df = mean_and_median(
        spark.createDataFrame(value_counts, "key int, value bigint, count bigint"),
        ["key"],
        "value",
    )
    expected = [
        (n, n, statistics.fmean(values), float(statistics.median(values)))
        for n, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("edges_per_batch", [1, 10_000])
def test_connected_components_on_long_chains_and_star_graphs(spark, edges_per_batch):
    ids = random.Random(0).sample(range(-(2**40), 2**40), 1200)
    components = [
        sorted(ids[:400]),
        ids[400:800],
        ids[800:1190],
        ids[1190:1192],
        *([node] for node in ids[1192:]),
    ]
    edges = [
        *itertools.pairwise(components[0]),
        *itertools.pairwise(components[1]),
        *((ids[900], node) for node in components[2]),
    ]
    edges += [tuple(components[3])] * 3 + [(ids[-1], ids[-1])]
    random.Random(1).shuffle(edges)
    nodes_df = spark.createDataFrame([(node,) for node in ids], "node bigint")
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        edges_df = spark.createDataFrame(edges, "x bigint, y bigint")
        labels = dict(
            with_component(nodes_df, "node", edges_df, edges_per_task=100).collect()
        )
    assert all(
        len({labels[node] for node in component}) == 1 for component in components
    )
    assert len(set(labels.values())) == len(components)
