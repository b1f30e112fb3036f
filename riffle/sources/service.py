"""The signed results service: request URIs, HMAC signatures and fetching.

Each call is a GET of ``<base>/api/ResultsVer1`` with four parameters
(organisation, comma-separated sites, MinDate, MaxDate as MM-dd-yyyy).  The
service checks three headers: the user, a UTC stamp ``MM/dd/yyyy hh:mm:ss
AM`` and the base64 HMAC-SHA256 of user + stamp + URI + 'GET', keyed by the
base64-decoded account secret.

The secret never enters a plan, a log or an output: callers pass a
*provider*, a function the executors call to obtain it (from an environment
variable, a mounted file, a secret store).  Only the provider's code travels
with the task.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import hmac
import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SecretProvider = Callable[[], str]

RESULTS_PATH = "/api/ResultsVer1"


def secret_from_env(variable: str) -> SecretProvider:
    """Provider reading the secret from an executor environment variable."""
    return lambda: os.environ[variable]


def secret_from_file(path: str) -> SecretProvider:
    """Provider reading the secret from a file mounted on every executor."""

    def read() -> str:
        with open(path, encoding="utf-8") as handle:
            return handle.read().strip()

    return read


def signature(secret: str, user: str, stamp: str, uri: str, method: str = "GET") -> str:
    """Base64 HMAC-SHA256 of user + stamp + uri + method, keyed by the
    base64-decoded secret."""
    key = base64.b64decode(secret)
    message = f"{user}{stamp}{uri}{method}".encode()
    return base64.b64encode(hmac.new(key, message, hashlib.sha256).digest()).decode()


def request_uri(base: Column | str, org: Column, sites: Column, min_date: Column, max_date: Column) -> Column:
    """The request URI, parameters in service order, without escaping."""
    base = F.lit(base) if isinstance(base, str) else base
    return F.concat(
        base,
        F.lit(RESULTS_PATH + "?OrganizationIdentifiersCsv="),
        org,
        F.lit("&MonitoringLocationIdentifiersCsv="),
        sites,
        F.lit("&MinDate="),
        min_date,
        F.lit("&MaxDate="),
        max_date,
    )


def request_text(base: str, org: str, sites: str, min_date: str, max_date: str) -> str:
    """``request_uri`` of a single request."""
    query = f"OrganizationIdentifiersCsv={org}&MonitoringLocationIdentifiersCsv={sites}&MinDate={min_date}&MaxDate={max_date}"
    return f"{base}{RESULTS_PATH}?{query}"


def utc_stamp(epoch_seconds: float | None = None) -> str:
    """Current UTC time as the service expects it, e.g. '01/02/2024 03:04:05 PM'."""
    return time.strftime("%m/%d/%Y %I:%M:%S %p", time.gmtime(epoch_seconds))


def sign_column(secret: SecretProvider) -> Callable[[Column, Column, Column], Column]:
    """An Arrow-batched UDF (user, stamp, uri) -> signature.

    The secret is obtained once per batch on the executor; HMAC is a small
    per-row helper over a few hundred bytes.
    """

    @F.pandas_udf(T.StringType())
    def sign(user: pd.Series, stamp: pd.Series, uri: pd.Series) -> pd.Series:
        key = secret()
        return pd.Series(
            [None if u is None or s is None or r is None else signature(key, u, s, r) for u, s, r in zip(user, stamp, uri)],
            dtype=object,
        )

    return sign


def sign_requests(requests: DataFrame, secret: SecretProvider) -> DataFrame:
    """Authentication headers of logged calls: user, stamp and signature."""
    sign = sign_column(secret)
    return requests.select(
        "request_id",
        F.col("user_login").alias("x_user_id"),
        F.col("stamp").alias("x_stamp"),
        sign(F.col("user_login"), F.col("stamp"), F.col("uri")).alias("x_signature"),
    )


@dataclass(frozen=True)
class Reply:
    status: int | None
    body: str | None
    content_type: str | None = None


# A transport sends one signed GET: (uri, headers, attempt) -> Reply.
Transport = Callable[[str, dict, int], Reply]


def http_transport(timeout: float = 120.0) -> Transport:
    """Transport over HTTPS with the standard library."""

    def send(uri: str, headers: dict, attempt: int) -> Reply:
        import urllib.error
        import urllib.request

        request = urllib.request.Request(uri, headers=headers, method="GET")
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return Reply(response.status, response.read().decode("utf-8"), response.headers.get("Content-Type"))
        except urllib.error.HTTPError as error:
            return Reply(error.code, error.read().decode("utf-8", "replace"), error.headers.get("Content-Type"))
        except OSError:
            return Reply(None, None, None)

    return send


FETCH_SCHEMA = T.StructType(
    [
        T.StructField("org_id", T.StringType()),
        T.StructField("location_ids", T.StringType()),
        T.StructField("min_date", T.StringType()),
        T.StructField("max_date", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("stamp", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
    ]
)


def attempts(
    uri: str, transport: Transport, key: str, user: str, max_attempts: int, retry_wait: float
) -> Iterator[tuple[int, str, Reply, str]]:
    """Send a signed GET until it succeeds: (attempt, stamp, reply, outcome) of each try.

    Each try is signed with a fresh stamp.  The last one is 'ok' (status 200)
    or 'failed', earlier ones are 'retried'.  The wait before a retry starts at
    ``retry_wait`` seconds and doubles each time.
    """
    for attempt in range(1, max_attempts + 1):
        stamp = utc_stamp()
        headers = {
            "Content-Type": "application/json",
            "X-UserID": user,
            "X-Stamp": stamp,
            "X-Signature": signature(key, user, stamp, uri),
        }
        reply = transport(uri, headers, attempt)
        if reply.status == 200 or attempt == max_attempts:
            yield attempt, stamp, reply, "ok" if reply.status == 200 else "failed"
            return
        yield attempt, stamp, reply, "retried"
        time.sleep(retry_wait * 2 ** (attempt - 1))


def fetch_batches(
    batches: DataFrame,
    transport: Transport,
    secret: SecretProvider,
    user: str,
    max_attempts: int = 3,
    retry_wait: float = 1.0,
) -> DataFrame:
    """Send one signed GET per batch row, retrying refusals and errors.

    ``batches`` has org_id, location_ids, min_date, max_date and uri.  Each
    attempt is signed with a fresh stamp.  One output row per attempt; the
    last attempt of a batch has outcome 'ok' (status 200) or 'failed' (all
    ``max_attempts`` refused, erred or unanswered); earlier ones 'retried'.
    The wait before a retry starts at ``retry_wait`` seconds and doubles each
    time.  Every reply is passed on as it arrives, as an Arrow batch of one row:
    a task holds one body, and building a data frame per reply would take longer
    than a fast service.
    Batches are spread over tasks like any rows; repartition ``batches`` to
    cap the number of concurrent calls.
    """

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = secret()
        for frame in frames:
            for row in frame.to_pylist():
                for attempt, stamp, reply, outcome in attempts(row["uri"], transport, key, user, max_attempts, retry_wait):
                    answer = {
                        "attempt": attempt, "stamp": stamp, "status_code": reply.status, "content_type": reply.content_type,
                        "body": reply.body, "received_at": dt.datetime.now(dt.timezone.utc), "outcome": outcome,
                    }
                    yield pa.RecordBatch.from_pylist([row | answer], schema=reply_schema)

    arrow = {"string": pa.string(), "int": pa.int32(), "timestamp": pa.timestamp("us", "UTC")}
    reply_schema = pa.schema([(f.name, arrow[f.dataType.simpleString()]) for f in FETCH_SCHEMA])
    return batches.select("org_id", "location_ids", "min_date", "max_date", "uri").mapInArrow(run, FETCH_SCHEMA)
