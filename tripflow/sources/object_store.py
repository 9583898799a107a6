"""Options for an S3-compatible object store with path-style access.

Settings come from the environment. They are returned as reader and writer
options (Spark passes file-source options on to the Hadoop file system), or
as ``spark.hadoop.*`` builder settings for a whole session. TLS stays on
unless the caller turns it off. The ``hadoop-aws`` package must be on the
class path for ``s3a://`` paths to resolve.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

# Environment variables read for the object store.
ENDPOINT_VAR = "S3_ENDPOINT_URL"
PORT_VAR = "BUCKET_PORT"
ACCESS_KEY_VAR = "AWS_ACCESS_KEY_ID"
SECRET_KEY_VAR = "AWS_SECRET_ACCESS_KEY"
DATA_BUCKET_VAR = "DATA_REPOSITORY_BUCKET"
OUTPUT_BUCKET_VAR = "BUCKET_NAME"


def s3a_options(env: Mapping[str, str] | None = None, ssl: bool = True) -> dict[str, str]:
    """``fs.s3a.*`` settings for the endpoint and credentials named in ``env``.

    Only the settings whose variables are present are returned, so an empty
    environment gives no options and the default credential chain applies.
    """
    env = os.environ if env is None else env
    opts: dict[str, str] = {}
    endpoint = env.get(ENDPOINT_VAR)
    if endpoint:
        port = env.get(PORT_VAR)
        opts["fs.s3a.endpoint"] = f"{endpoint}:{port}" if port else endpoint
        opts["fs.s3a.path.style.access"] = "true"
        opts["fs.s3a.connection.ssl.enabled"] = "true" if ssl else "false"
    if env.get(ACCESS_KEY_VAR):
        opts["fs.s3a.access.key"] = env[ACCESS_KEY_VAR]
    if env.get(SECRET_KEY_VAR):
        opts["fs.s3a.secret.key"] = env[SECRET_KEY_VAR]
    return opts


def session_settings(env: Mapping[str, str] | None = None, ssl: bool = True) -> dict[str, str]:
    """The same settings as ``spark.hadoop.*`` keys for ``SparkSession.builder.config``."""
    return {f"spark.hadoop.{k}": v for k, v in s3a_options(env, ssl).items()}


def bucket_uri(bucket_var: str, prefix: str = "", env: Mapping[str, str] | None = None) -> str:
    """``s3a://<bucket>/<prefix>`` for the bucket named by the environment variable ``bucket_var``."""
    env = os.environ if env is None else env
    bucket = env[bucket_var]
    return f"s3a://{bucket}/{prefix.lstrip('/')}"
