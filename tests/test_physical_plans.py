"""Tests for the physical plan properties that determine how jobs perform at scale."""

import re
from datetime import date

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.builders import DAY, START_SECONDS, settings, make_ticks_df
from ticklake.jobs.charts import get_candle_history, refresh_candles, store_candles
from ticklake.jobs.upkeep import merge_small_files
from ticklake.operators.ordered import dedup_in_order
from ticklake.operators.quality import dedup_effect
from ticklake.plans import (
    audits,
    charts,
    ingestion,
    live_views,
    market,
    overlays,
    traffic,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with settings({"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def sample(snapshots) -> str:
    return str(snapshots / "sf0.001")


def test_candle_history_prunes_partitions_row_groups_and_columns(lake, plan_of):
    lake.bronze.replayed.append(make_ticks_df((0, 1.0)))
    plan = plan_of(get_candle_history(lake, ["A"]))
    assert re.search(r"PartitionFilters: .*shard#.*PushedFilters", plan)
    assert "EqualTo(symbol,A)" in plan
    assert (
        "ReadSchema: struct<seq:bigint,symbol:string,price:double,ts:timestamp>" in plan
    )


@pytest.fixture
def scans_of_writes(plan_of, monkeypatch):
    """Return a function that runs a job and captures the FileScan nodes of every DataFrame it writes."""

    def capture_scans(job, *args) -> list[str]:
        plans, original_write = [], DataFrame.write
        with monkeypatch.context() as patch:
            patch.setattr(
                DataFrame,
                "write",
                property(
                    lambda df: plans.append(plan_of(df)) or original_write.fget(df)
                ),
            )
            job(*args)
        return [
            node for plan in plans for node in plan.splitlines() if "FileScan" in node
        ]

    return capture_scans


def test_silver_extend_prunes_by_day_and_pushes_down_time_and_symbol(
    lake, scans_of_writes
):
    lake.silver.rebuild(make_ticks_df((0, 1.0), (DAY, 1.0)))
    [scan] = scans_of_writes(lake.silver.extend, make_ticks_df((DAY + 5, 1.0)))
    assert "day=2025-01-02" in scan and "day=2025-01-01" not in scan
    assert all(
        predicate in scan
        for predicate in (
            "GreaterThanOrEqual(ts,",
            "LessThanOrEqual(ts,",
            "EqualTo(symbol,A)",
        )
    )


def test_refresh_candles_scans_only_recent_candles_of_affected_symbol(
    lake, scans_of_writes
):
    lake.bronze.replayed.append(make_ticks_df((0, 1.0), (DAY, 1.0), (DAY, 1.0, "B")))
    store_candles(lake, ["1h"])
    scans = scans_of_writes(
        refresh_candles, lake, make_ticks_df((DAY + 7_200, 2.0)), "1h"
    )
    assert all(
        "EqualTo(symbol,A)" in scan
        for scan in scans
        if "/candles/" in scan or "/buckets/3600s/commit=0000000001" in scan
    )
    [candles_scan] = (scan for scan in scans if "/candles/" in scan)
    assert f"GreaterThanOrEqual(time,{START_SECONDS + DAY})" in candles_scan


def test_store_candles_reads_back_only_finest_grained_buckets(lake, monkeypatch):
    lake.bronze.replayed.append(make_ticks_df((0, 1.0), (DAY, 2.0)))
    input_files, original_write = [], DataFrame.write
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(
            lambda df: input_files.extend(df.inputFiles()) or original_write.fget(df)
        ),
    )
    store_candles(lake)
    assert set(re.findall(r"/buckets/(\d+s)/", "".join(input_files))) == {"60s"}


def test_file_merge_scans_once_each_for_input_count_rewrite_and_output_count(
    lake, scans_of_writes, monkeypatch
):
    lake.bronze.live.append(make_ticks_df((0, 1.0), (1, 2.0, "B")))
    input_files = []
    original_count = DataFrame.count
    original_collect = DataFrame.collect
    monkeypatch.setattr(
        DataFrame,
        "count",
        lambda df: input_files.extend(df.inputFiles()) or original_count(df),
    )
    monkeypatch.setattr(
        DataFrame,
        "collect",
        lambda df: input_files.extend(df.inputFiles()) or original_collect(df),
    )
    scans = scans_of_writes(merge_small_files, lake, date(2025, 1, 2))
    assert ["_merged-" in scan for scan in scans if "/lake/bronze/" in scan] == [
        False,
        False,
        True,
    ]
    assert not any("/lake/bronze/" in file for file in input_files)


def test_file_merge_scans_skipped_full_size_files_once(lake, scans_of_writes):
    lake.bronze.live.append(make_ticks_df((0, 1.0)))
    lake.bronze.live.merge_small_files(date(2025, 1, 2))
    [merged_part] = lake.bronze.live.version().parts
    lake.bronze.live.append(make_ticks_df((1, 2.0)))
    # Disable AQE: an adaptive plan only shows which nodes are reused after execution.
    with settings({"spark.sql.adaptive.enabled": "false"}):
        scans = scans_of_writes(merge_small_files, lake, date(2025, 1, 2), 100)
    assert sum(merged_part in scan for scan in scans) == 1


@pytest.mark.parametrize(
    "query",
    [
        charts.tick_count_bars,
        audits.late_tick_report,
        traffic.chat_price_as_of,
        traffic.replay_history_requests,
    ],
)
def test_row_counts_for_slice_sizing_read_no_columns(
    spark, sample, plan_of, monkeypatch, query
):
    plans, original_count = [], DataFrame.count
    monkeypatch.setattr(
        DataFrame,
        "count",
        lambda df: plans.append(plan_of(df.groupBy().count())) or original_count(df),
    )
    query(spark, sample)
    # The row index is generated by the reader, not stored.
    plan_text = "".join(plans).replace("_tmp_metadata_row_index:bigint", "")
    assert set(re.findall(r"ReadSchema: (.*)", plan_text)) == {"struct<>"}


def test_date_range_query_pushes_upper_bound_down_to_price_scans(
    spark, sample, plan_of
):
    scans = [
        node
        for node in plan_of(charts.candles_for_date_range(spark, sample)).splitlines()
        if "FileScan" in node
    ]
    assert scans and all(
        "LessThan(ts," in scan or "price" not in scan for scan in scans
    )


def test_dedup_in_order_uses_one_shuffle_and_one_sort(spark, plan_of):
    plan = plan_of(
        dedup_in_order(make_ticks_df((0, 1.0), (1, 1.0)), ["symbol", "ts"], ["seq"])
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_dedup_effect_uses_one_shuffle_and_one_sort(spark, plan_of):
    plan = plan_of(
        dedup_effect(make_ticks_df(*((30 * i, 1.0) for i in range(400))), 60)
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [
        charts.candles_with_gap_guard,
        overlays.moving_average_bands,
        market.rolling_24h_ticker,
    ],
)
def test_partial_aggregation_precedes_first_shuffle_and_explode_follows_last(
    spark, sample, plan_of, query
):
    nodes_bottom_up = plan_of(query(spark, sample)).strip().splitlines()[::-1]
    shuffle_indices = [
        i for i, node in enumerate(nodes_bottom_up) if "Exchange" in node
    ]
    assert len(shuffle_indices) == 2
    assert "partial_" in nodes_bottom_up[shuffle_indices[0] - 1]
    assert not any(
        "Generate" in node for node in nodes_bottom_up[: shuffle_indices[-1]]
    )


@pytest.mark.parametrize(
    "query", [charts.candle_history, charts.realtime_quotes, ingestion.watchlist_audit]
)
def test_payload_is_parsed_once_without_python_udfs(spark, sample, plan_of, query):
    plan = plan_of(query(spark, sample))
    assert plan.count("from_json") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_chat_context_broadcasts_neither_stream_even_below_threshold(
    spark, awkward, plan_of
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        context_df = live_views.stream_chat_market_context(spark, str(awkward))
        assert any(row.n_trades for row in context_df.collect())
        assert "Broadcast" not in plan_of(context_df)
