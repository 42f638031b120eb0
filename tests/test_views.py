"""Live views must not depend on batch boundaries, restarts or replayed batches."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    DAY,
    make_arrow_table,
    at,
    collect_ohlc_by_time,
    record,
    rows,
    tick,
    make_ticks_df,
)
from tests.compare import assert_same_rows, connect_duckdb
from tests.streams import FileStreamSource, uncommit_last_batch
from ticklake import schemas
from ticklake.functions.clock import day_number
from ticklake.plans import live_views
from ticklake.sources.snapshot import TABLES
from ticklake.streaming import views
from ticklake.streaming.alerts import PriceJumpAlerts
from ticklake.streaming.runner import CATCH_UP, run_streams

STREAMING_VIEW_CASES = {
    views.latest_prices: ("topic_records", live_views.LATEST_PRICE_STREAM_SQL),
    PriceJumpAlerts: ("topic_records", live_views.STREAM_PRICE_JUMP_ALERTS_SQL),
    views.live_candles: ("bronze_ticks", live_views.LIVE_CANDLE_STREAM_SQL),
    views.running_stats: ("bronze_ticks", live_views.STREAM_RUNNING_STATS_SQL),
    views.activity_sessions: ("bronze_ticks", live_views.STREAM_ACTIVITY_SESSIONS_SQL),
    views.sliding_vwap: ("bronze_ticks", live_views.STREAM_SLIDING_VWAP_SQL),
}


def refresh_view(view, source: FileStreamSource):
    run_streams([view.follow(source.stream())], CATCH_UP)
    return view.read()


@pytest.mark.parametrize("open_view", STREAMING_VIEW_CASES)
def test_micro_batches_with_restart_and_replay_match_batch_result(
    lake, awkward, tmp_path, open_view
):
    table, reference_sql = STREAMING_VIEW_CASES[open_view]
    sorted_table = pq.read_table(awkward / f"{table}.parquet").sort_by("seq")
    source = FileStreamSource(tmp_path / "arrivals", TABLES[table])
    source.deliver_table(sorted_table[:1])
    source.deliver_table(sorted_table[1:600])
    job = open_view(lake).follow(source.stream())
    run_streams([job], CATCH_UP)
    uncommit_last_batch(job.progress)
    source.deliver_table(sorted_table[600:])

    assert_same_rows(
        refresh_view(open_view(lake), source).toArrow(),
        connect_duckdb(awkward).sql(reference_sql).to_arrow_table(),
    )


def test_batch_replayed_after_compaction_is_not_double_counted(lake):
    view = views.activity_sessions(lake)
    for batch_id in range(4):
        for _ in range(2):
            view.add(make_ticks_df((batch_id, 1.0)), batch_id)
            view.table.fold(max_commits=1)
    assert rows(view.read()) == [("A", at(0), at(3), 4)]


def test_late_tick_updates_its_bucket_and_later_buckets_without_rereading_earlier_ticks(
    lake, tmp_path
):
    source = FileStreamSource(tmp_path / "ticks", schemas.BRONZE)
    view = views.live_candles(lake, "1m")
    first_file = source.deliver(tick(0, 1.0), tick(180, 2.0))
    assert collect_ohlc_by_time(refresh_view(view, source)) == {
        60: (1, 1, 1, 1),
        120: (1, 1, 1, 1),
        180: (1, 2, 1, 2),
    }

    first_file.write_bytes(
        b"damaged on purpose, so that reading these ticks again would fail"
    )
    source.deliver(tick(70, 5.0))
    assert collect_ohlc_by_time(refresh_view(view, source)) == {
        60: (1, 5, 1, 5),
        120: (5, 5, 5, 5),
        180: (5, 5, 2, 2),
    }


def test_late_tick_merges_two_sessions(lake, tmp_path):
    source = FileStreamSource(tmp_path / "ticks", schemas.BRONZE)
    view = views.activity_sessions(lake)
    source.deliver(tick(0, 1.0), tick(3_600, 1.0), tick(5_400.001, 1.0))
    assert len(rows(refresh_view(view, source))) == 3

    source.deliver(tick(1_800, None))
    assert rows(refresh_view(view, source)) == [
        ("A", at(0), at(3_600), 3),
        ("A", at(5_400.001), at(5_400.001), 1),
    ]


def test_latest_prices_upserts_by_arrival_order_and_preserves_other_symbols(
    lake, tmp_path
):
    source = FileStreamSource(tmp_path / "topic", schemas.TOPIC_RECORD)
    source.deliver(record(20, 105.0), record(20, 7.0, "B"))
    refresh_view(views.latest_prices(lake), source)
    source.deliver(record(5, 100.0), record(30, None, "B"))
    assert rows(refresh_view(views.latest_prices(lake), source), "symbol", "price") == [
        ("A", 100.0),
        ("B", 7.0),
    ]


def test_chat_context_includes_trades_arriving_after_request(lake, tmp_path):
    request_source = FileStreamSource(tmp_path / "questions", schemas.CHAT_REQUEST)
    trade_source = FileStreamSource(tmp_path / "ticks", schemas.BRONZE)
    context = views.ChatContext(lake)
    # The chat request is synthetic test data.
    request_source.deliver(("up or down?", "A", at(1_019)))
    trade_source.deliver(tick(59, 9.0), tick(960, 9.0), tick(30 * DAY, 9.0))
    run_streams(
        context.follow(request_source.stream(), trade_source.stream()), CATCH_UP
    )
    assert rows(context.read()) == [(1, "A", 0, None, None, None)]

    trade_source.deliver(tick(959, 2.0), tick(60, 3.0))
    trade_source.deliver(tick(958, 1.0))
    run_streams(
        context.follow(request_source.stream(), trade_source.stream()), CATCH_UP
    )
    assert rows(context.read()) == [(1, "A", 3, 3.0, 1.0, 2.0)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (0, 2, 1)])
def test_latest_prices_uses_send_time_across_partitions_regardless_of_read_order(
    lake, tmp_path, order
):
    # In partition 0, the last tick has an earlier producer timestamp than the preceding tick.
    batches = [
        [(0, 900, *record(30, 1.0))],
        [(0, 901, *record(10, 2.0))],
        [(1, 5, *record(20, 3.0)), (2, 0, *record(20, 4.0))],
    ]
    source = FileStreamSource(tmp_path / "topic", schemas.PARTITION_RECORD)
    view = views.latest_prices(lake, with_origin=True)
    for batch_index in order:
        source.deliver_table(
            make_arrow_table(schemas.PARTITION_RECORD, batches[batch_index])
        )
    assert rows(
        refresh_view(view, source), "price", "partition_id", "record_offset"
    ) == [(4.0, 2, 0)]


@pytest.mark.parametrize("open_view", [views.activity_sessions, PriceJumpAlerts])
def test_checkpoint_loss_preserves_view_data_and_blocks_streaming_until_rebuild(
    lake, tmp_path, open_view
):
    table, _ = STREAMING_VIEW_CASES[open_view]
    make_row = record if table == "topic_records" else tick
    initial_source, resumed_source = (
        FileStreamSource(tmp_path / name, TABLES[table])
        for name in ("earlier", "later")
    )
    initial_source.deliver(make_row(0, 1.0), make_row(1, 2.0))
    rows_before = rows(refresh_view(open_view(lake), initial_source))
    shutil.rmtree(f"{lake.root}/progress")

    assert rows(open_view(lake).read()) == rows_before and len(rows_before) == 1
    with pytest.raises(views.MissingCheckpointError):
        open_view(lake).follow(initial_source.stream())
    open_view(lake).rebuild(make_ticks_df((0, 1.0), (1, 2.0)))
    resumed_source.deliver(make_row(DAY, 4.0))
    rows_after = rows(refresh_view(open_view(lake), resumed_source))
    assert len(rows_after) == 2 and rows_before[0] in rows_after


def test_running_stats_resume_after_rebuild_from_history(lake, tmp_path):
    initial_source, resumed_source = (
        FileStreamSource(tmp_path / name, schemas.BRONZE)
        for name in ("earlier", "later")
    )
    view = views.running_stats(lake)
    history_df = make_ticks_df((0, 1.0), (DAY, 3.0))
    initial_source.deliver(tick(0, 1.0), tick(DAY, 3.0))
    rows_before = rows(refresh_view(view, initial_source))
    with pytest.raises(ValueError, match="twice"):
        view.rebuild(history_df)
    shutil.rmtree(f"{lake.root}/progress")

    with pytest.raises(views.MissingCheckpointError):
        view.follow(initial_source.stream())
    assert rows(view.read()) == rows_before
    view.rebuild(history_df)
    resumed_source.deliver(tick(60, 5.0))
    assert rows(refresh_view(view, resumed_source)) == [
        ("A", "2025-01-02", 3, 5.0, 1.0, 3.0, pytest.approx(2.0))
    ]


def test_summary_read_prunes_by_day_and_merges_only_days_with_multiple_summaries(
    lake, capsys
):
    view = views.sliding_vwap(lake)
    for batch_id, day in enumerate([0, 1, 1]):
        view.add(make_ticks_df((day * DAY + 7_200, 1.0)), batch_id)
    first_day_df = view.read([date(2025, 1, 1)])
    assert (
        rows(first_day_df, "n_trades") == [(1,)] * 4
        and len(first_day_df.inputFiles()) == 1
    )
    assert rows(view.read(), "n_trades") == [(1,)] * 4 + [(2,)] * 4
    view.table.read([day_number("2025-01-01")]).explain()
    assert "Aggregate" not in capsys.readouterr().out
