"""Object-store settings come from the environment."""

from __future__ import annotations

from tripflow.sources.object_store import bucket_uri, s3a_options, session_settings

# Made-up endpoint and credentials for the test.
ENV = {"S3_ENDPOINT_URL": "http://store.example", "BUCKET_PORT": "9000", "AWS_ACCESS_KEY_ID": "test-key",
       "AWS_SECRET_ACCESS_KEY": "test-secret", "DATA_REPOSITORY_BUCKET": "data", "BUCKET_NAME": "out"}


def test_options_from_environment():
    opts = s3a_options(ENV)
    assert opts["fs.s3a.endpoint"] == "http://store.example:9000"
    assert opts["fs.s3a.path.style.access"] == "true"
    assert opts["fs.s3a.connection.ssl.enabled"] == "true"
    assert opts["fs.s3a.access.key"] == "test-key" and opts["fs.s3a.secret.key"] == "test-secret"
    assert s3a_options(ENV, ssl=False)["fs.s3a.connection.ssl.enabled"] == "false"


def test_empty_environment_gives_no_options():
    assert s3a_options({}) == {}


def test_session_settings_and_uris():
    assert session_settings(ENV)["spark.hadoop.fs.s3a.endpoint"] == "http://store.example:9000"
    assert bucket_uri("DATA_REPOSITORY_BUCKET", "/trips/", ENV) == "s3a://data/trips/"
