"""Tests for Gold and the chat log in an in-memory database. The questions and responses are synthetic."""

import uuid

import pytest

from tests.builders import START, rows
from tests.test_assistant import requests
from ticklake.operators import symbols
from ticklake.plans import services, traffic
from ticklake.sources.snapshot import Snapshot


def test_database_chat_log_contains_existing_rows_and_new_responses(spark, awkward):
    chat_log_df = services.chat_log_to_database(spark, str(awkward))
    stored_df, new_df = (
        chat_log_df.filter(f"origin = '{origin}'").drop("origin")
        for origin in ("stored", "new")
    )
    assert rows(stored_df.drop("source_id")) == rows(
        Snapshot(spark, awkward).table("chat_logs")
    )
    assert rows(new_df.drop("log_id", "logged_at")) == rows(
        traffic.answer_chat_requests(spark, str(awkward)).drop("log_id")
    )
    assert min(rows(new_df, "logged_at")) > (START,)
