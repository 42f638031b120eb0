"""Tests for requests to Kafka, object stores and HTTP endpoints. No test connects to a real service.

All addresses, credentials and responses are fake.
"""

import io
import json
import subprocess
import sys
from unittest.mock import Mock, patch
from urllib.error import HTTPError

import pytest

from tests.builders import rows, settings, make_ticks_df
from ticklake.operators import feed
from ticklake.plans import services
from ticklake.sources import exchange, topic
from ticklake.sources.object_store import object_store_settings


def make_http_error(status: int) -> HTTPError:
    return HTTPError("https://service.invalid", status, "refused", {}, None)


def test_kafka_subscription_defaults_to_latest_offset_and_tolerates_data_loss():
    kafka_topic = topic.topic_at("kafka://one.invalid:9092,two.invalid:9092/ticks")
    expected_options = {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "ticks",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    session = Mock()
    kafka_topic.subscribe(session)
    session.readStream.format.assert_called_once_with("kafka")
    assert (
        expected_options.items()
        <= session.readStream.format().options.call_args.kwargs.items()
    )
    assert kafka_topic.write_options()["topic"] == "ticks"

    kafka_topic.subscribe(session, from_start=True)
    assert (
        session.readStream.format().options.call_args.kwargs["startingOffsets"]
        == "earliest"
    )


def test_non_kafka_uri_is_folder_topic_and_kafka_uri_requires_topic_name():
    assert topic.topic_at("s3a://bucket/topic") == topic.FolderTopic(
        "s3a://bucket/topic"
    )
    with pytest.raises(ValueError, match="SERVERS/NAME"):
        topic.topic_at("kafka://one.invalid:9092")


def test_kafka_round_trip_keys_by_symbol_and_uses_offset_as_seq(spark):
    published_df = topic.to_kafka(feed.encode_ticks(make_ticks_df((5, 1.5))))
    assert rows(published_df, "key") == [("A",)]
    consumed_df = published_df.selectExpr(
        "value", "3 AS partition", "1L AS offset", "current_timestamp() AS timestamp"
    )
    assert rows(feed.decode_ticks(topic.from_kafka(consumed_df))) == rows(
        make_ticks_df((5, 1.5))
    )
    assert rows(topic.from_kafka(consumed_df), "partition_id", "record_offset") == [
        (3, 1)
    ]


@pytest.mark.parametrize(
    ("query", "given", "missing"),
    [
        (
            services.tail_broker_with_lost_offsets,
            services.KAFKA_SERVERS_SETTING,
            services.LAKE_ROOT_SETTING,
        ),
        (
            services.lake_on_object_store,
            services.STORE_ENDPOINT_SETTING,
            services.LAKE_ROOT_SETTING,
        ),
        (
            services.chat_log_to_database,
            services.DATABASE_URL_SETTING,
            services.MODEL_URL_SETTING,
        ),
    ],
)
def test_rejects_mixing_real_and_stub_services(spark, empty, query, given, missing):
    with settings({given: "service.invalid"}), pytest.raises(ValueError, match=missing):
        query(spark, str(empty))


@pytest.mark.parametrize(
    "query", [services.hosted_model_replies, services.tail_broker_with_lost_offsets]
)
def test_dry_run_leaves_real_lake_unchanged(spark, awkward, tmp_path, query):
    with settings({services.LAKE_ROOT_SETTING: str(tmp_path)}):
        assert not query(spark, str(awkward)).isEmpty()
    assert list(tmp_path.iterdir()) == []


def test_object_store_endpoint_and_credentials_are_applied_before_opening_bucket(
    spark, empty
):
    conf = {
        services.LAKE_ROOT_SETTING: "s3a://made-up/lake",
        services.STORE_ENDPOINT_SETTING: "http://store.invalid",
        **dict(zip(services.STORE_KEY_SETTINGS, ["made-up-key", "made-up-secret"])),
    }
    with settings(conf), patch.object(
        services, "Lake", side_effect=ConnectionError
    ), pytest.raises(ConnectionError):
        services.lake_on_object_store(spark, str(empty))
    applied = [
        spark._jsc.hadoopConfiguration().get(f"fs.s3a.bucket.made-up.{name}")
        for name in ("endpoint", "secret.key")
    ]
    assert applied == ["http://store.invalid", "made-up-secret"]


def test_object_store_settings_are_derived_from_endpoint_and_credentials():
    assert object_store_settings(
        "http://store.invalid:9000", "made-up-key", "made-up-secret"
    ) == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.invalid:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
        "spark.hadoop.fs.s3a.access.key": "made-up-key",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
        "spark.hadoop.fs.s3a.aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
    }
    bucket_conf = object_store_settings("https://store.invalid", bucket="lake")
    assert (
        bucket_conf["spark.hadoop.fs.s3a.bucket.lake.connection.ssl.enabled"] == "true"
        and len(bucket_conf) == 3
    )


@pytest.mark.parametrize(
    "arguments", [("store.invalid:9000",), ("https://store.invalid", "made-up-key")]
)
def test_rejects_incomplete_object_store_settings(arguments):
    with pytest.raises(ValueError):
        object_store_settings(*arguments)


def test_http_fetch_requests_one_page_of_minute_bars(monkeypatch):
    urlopen = Mock(return_value=io.BytesIO(b"[]"))
    monkeypatch.setattr(exchange, "urlopen", urlopen)
    assert exchange.http_fetch("https://exchange.invalid/bars")("A&B", 60_000) == "[]"
    [url] = urlopen.call_args.args
    assert (
        url
        == "https://exchange.invalid/bars?symbol=A%26B&interval=1m&startTime=60000&limit=1000"
    )
