"""Session settings for a lake on an S3-compatible object store."""

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def object_store_settings(
    endpoint: str,
    access_key: str | None = None,
    secret_key: str | None = None,
    bucket: str | None = None,
) -> dict[str, str]:
    """Return `build_session` settings that point `s3a://` paths at the object store at `endpoint`.

    The endpoint's scheme determines whether TLS is used. Without keys, Hadoop uses its default credential provider
    chain. If `bucket` is given, the settings apply only to that bucket. Requires Hadoop's S3A connector.
    """
    scheme = urlsplit(endpoint).scheme
    if scheme not in ("http", "https"):
        raise ValueError(
            f"the endpoint must start with http:// or https://, not {endpoint!r}"
        )
    if (access_key is None) != (secret_key is None):
        raise ValueError("give both the access key and the secret key, or neither")
    options = {
        "endpoint": endpoint,
        "path.style.access": "true",
        "connection.ssl.enabled": str(scheme == "https").lower(),
    }
    if access_key is not None:
        options |= {
            "access.key": access_key,
            "secret.key": secret_key,
            "aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
        }
    prefix = f"spark.hadoop.fs.s3a.bucket.{bucket}" if bucket else "spark.hadoop.fs.s3a"
    return {f"{prefix}.{key}": value for key, value in options.items()}


def configure_object_store(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply `object_store_settings` to a running session. Call this before the session first accesses the bucket."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for key, value in settings.items():
        hadoop_conf.set(key.removeprefix("spark.hadoop."), value)
