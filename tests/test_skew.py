"""Tests for the data skew helpers that distribute a hot symbol across tasks."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import col, spark_partition_id, timestamp_micros, unix_micros

from tests.builders import INF, make_df, with_sequence_ids, rows, settings
from ticklake.folders import materialize
from ticklake.operators import ordered
from ticklake.operators.lookup import join_lookup
from ticklake.session import get_broadcast_threshold

pytestmark = pytest.mark.usefixtures("spark")

SCHEMA = "seq bigint, symbol string, moment bigint, value bigint"


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Generate skewed rows: about 90% share one `symbol` and about 50% share one `moment`."""
    rng = random.Random(5)
    return with_sequence_ids(
        (
            rng.choice(["HOT"] * 27 + ["", "A", "é"]),
            rng.choice([50, 50, None, rng.randrange(100)]),
            rng.choice([None, None, rng.randrange(1_000)]),
        )
        for _ in range(4_000)
    )


def make_materialized_df(records: list[tuple]):
    return materialize(make_df(SCHEMA, records))


def sort_rows(records: list[tuple]) -> list[tuple]:
    return sorted(records, key=lambda row: (row[1], row[2] is not None, row[2], row[0]))


def get_max_partition_size(df) -> int:
    return max(Counter(rows(df.select(spark_partition_id()))).values())


@pytest.mark.parametrize("rows_per_slice", [37, 1_000_000])
def test_scans_match_python_reference_regardless_of_slice_boundaries(
    skewed, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", rows_per_slice)
    value = col("value")
    scans = {
        "place": ordered.row_number(),
        "most": ordered.running_max(value),
        "least": ordered.running_min(value),
        "before": ordered.last_non_null(value),
    }
    expected = []
    for _, group in groupby(sort_rows(skewed), key=lambda row: row[1]):
        group_rows = list(group)
        prefixes = list(
            accumulate(
                ([] if row[3] is None else [row[3]] for row in group_rows), initial=[]
            )
        )
        for row_number, (row, prev_prefix, prefix) in enumerate(
            zip(group_rows, prefixes, prefixes[1:]), 1
        ):
            last_value = prev_prefix[-1] if prev_prefix else None
            expected.append(
                (
                    row[0],
                    row_number,
                    max(prefix, default=None),
                    min(prefix, default=None),
                    last_value,
                )
            )

    scanned_df = ordered.scan_in_order(
        make_materialized_df(skewed), ["moment", "seq"], **scans
    )
    assert rows(scanned_df, "seq", *scans) == sorted(expected)


@pytest.mark.parametrize("rows_per_slice", [37, 1_000_000])
def test_dedup_returns_first_row_per_key_in_sorted_order(
    skewed, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", rows_per_slice)
    deduped_df = ordered.dedup_in_order(
        make_materialized_df(skewed * 2), ["symbol", "moment"], ["seq"]
    )
    expected = [
        next(group) for _, group in groupby(sort_rows(skewed), key=lambda row: row[1:3])
    ]
    assert [tuple(row) for row in deduped_df.collect()] == expected


@pytest.mark.parametrize("rows_per_slice", [37, 1_000_000])
def test_with_previous_adds_preceding_row_within_each_symbol(
    skewed, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", rows_per_slice)
    lagged_df = ordered.with_previous(
        make_materialized_df(skewed), ["moment", "seq"]
    ).filter("previous IS NOT NULL")
    expected = [
        (row[0], prev[0], prev[2])
        for prev, row in pairwise(sort_rows(skewed))
        if prev[1] == row[1]
    ]
    assert rows(
        lagged_df.selectExpr("seq AS own", "previous.seq", "previous.moment")
    ) == sorted(expected)


def test_extreme_values_are_preserved_across_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 1)
    micros = [
        -(2**62),
        -70_000_000_000_000_001,
        -12_220_000_000_000_001,
        -1,
        1,
        2**62,
        2**62 + 1,
    ]
    values = list(zip(micros, [INF, -INF, 5e-324, 0.1 + 0.2, None, 1.7e308, 0.0]))
    df = make_df(
        "symbol string, micros bigint, price double",
        [('"\\\0\n𝔸', *value) for value in values],
    )
    lagged_df = ordered.with_previous(
        df.withColumn("ts", timestamp_micros("micros")), ["ts", "price"]
    )
    assert rows(lagged_df.select(unix_micros("previous.ts"), "previous.price")) == [
        (None, None),
        *values[:-1],
    ]


def test_slices_are_balanced_when_sort_key_is_skewed(skewed, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 400)
    assert (
        get_max_partition_size(
            ordered.RangeSlices(make_materialized_df(skewed), ["moment", "seq"]).rows()
        )
        < 500
    )


def test_slices_are_balanced_by_weight_and_propagate_running_sum(spark):
    weights = [1_000 if 500 <= seq < 700 else 1 for seq in range(4_000)]
    df = make_materialized_df(
        [(seq, "A", 0, weight) for seq, weight in enumerate(weights)]
    )
    slices = ordered.RangeSlices(df, ["seq"], size=20_000, weight="value")
    assert (
        max(total for _, total in rows(slices.rows().groupBy("slice").sum("value")))
        < 30_000
    )
    assert rows(slices.scan(total=ordered.running_sum(col("value"))), "total") == list(
        zip(accumulate(weights))
    )


@pytest.mark.parametrize("size", [37, 1_000_000])
def test_with_neighbours_adds_lag_and_lead_per_group_across_slice_boundaries(
    skewed, size
):
    expected = []
    for _, group in groupby(sort_rows(skewed), key=lambda row: row[1]):
        seq_ids = [row[0] for row in group]
        expected += zip(seq_ids, [None, *seq_ids], [*seq_ids[1:], None])
    result_df = ordered.RangeSlices(
        make_materialized_df(skewed), ["moment", "seq"], size=size
    ).with_neighbours(col("seq"))
    assert rows(result_df, "seq", "before", "after") == sorted(expected)


def test_query_plan_stays_small_with_thousands_of_slices(skewed, monkeypatch, capsys):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 1)
    ordered.dedup_in_order(
        make_materialized_df(skewed), ["symbol", "moment"], ["seq"]
    ).explain()
    assert capsys.readouterr().out.count("element_at") <= len(skewed).bit_length()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "join"), [("1m", "BroadcastHashJoin"), ("100", "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_threshold(skewed, capsys, how, limit, join):
    ticks_df = make_materialized_df(skewed)
    lookup_df = make_df(
        "symbol string, name string", [("HOT", "h"), ("", "e"), ("Z", "z")]
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = join_lookup(ticks_df, lookup_df, how=how)
        joined_df.explain()
        assert join in capsys.readouterr().out
        assert rows(joined_df) == rows(ticks_df.join(lookup_df, "symbol", how))


def test_non_broadcast_lookup_join_distributes_hot_key(skewed):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(shuffle_join_conf):
        joined_df = join_lookup(
            make_materialized_df(skewed), make_df("symbol string", [("HOT",)])
        )
        assert get_max_partition_size(joined_df) < len(skewed) / 3


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("512", 512), ("2k", 2_048), ("10MB", 10 * 2**20)],
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, limit):
    with settings({"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit
