"""The results service as a Spark data source: ``spark.read.format("monitoring_results")``.

One partition is one signed request, for up to ``batch_size`` sites and one
water year, so a large download spreads over the executors and a lost one only
repeats its own requests.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from riffle.sources import service as SV
from riffle.sources.responses import parse_bodies, typed_activities

FORMAT = "monitoring_results"
REQUIRED = ("base", "org", "sites", "min_date", "max_date", "user")


@dataclass
class Request(InputPartition):
    org_id: str
    location_ids: str
    min_date: str
    max_date: str


def water_years(first: dt.date, last: dt.date) -> Iterator[tuple[dt.date, dt.date]]:
    """The days from ``first`` to ``last``, cut after each 30 September."""
    while first <= last:
        end = min(last, dt.date(first.year + (first.month >= 10), 9, 30))
        yield first, end
        first = end + dt.timedelta(days=1)


def is_array(body: str | None) -> bool:
    """Whether ``body`` is a complete JSON array; NaN and Infinity are no JSON."""

    def refuse(constant: str) -> None:
        raise ValueError(constant)

    try:
        return isinstance(json.loads(body or "", parse_constant=refuse), list)
    except ValueError:
        return False


class ResultsReader(DataSourceReader):
    def __init__(self, options: dict, transport: SV.Transport, secret: SV.SecretProvider):
        missing = [name for name in REQUIRED if not options.get(name)]
        if missing:
            raise ValueError(f"options missing for {FORMAT}: {', '.join(missing)}")
        self.options, self.transport, self.secret = dict(options), transport, secret

    def partitions(self) -> list[Request]:
        sites = sorted({s.strip() for s in self.options["sites"].split(",")} - {""})
        size = int(self.options.get("batch_size", 10))
        days = [dt.date.fromisoformat(self.options[name]) for name in ("min_date", "max_date")]
        return [
            Request(self.options["org"], ",".join(sites[i : i + size]), f"{first:%m-%d-%Y}", f"{last:%m-%d-%Y}")
            for i in range(0, len(sites), size)
            for first, last in water_years(*days)
        ]

    def read(self, partition: Request | None) -> Iterator[tuple]:
        if partition is None:  # Spark's way to read a source without partitions.
            return
        asked = (partition.org_id, partition.location_ids, partition.min_date, partition.max_date)
        uri = SV.request_text(self.options["base"], *asked)
        tries = SV.attempts(
            uri,
            self.transport,
            self.secret(),
            self.options["user"],
            int(self.options.get("max_attempts", 3)),
            float(self.options.get("retry_wait", 1)),
        )
        for _, _, reply, outcome in tries:
            if outcome == "failed":
                raise RuntimeError(f"no answer from the results service, last status {reply.status}: {uri}")
            if outcome == "ok":
                if not is_array(reply.body):
                    raise RuntimeError(f"no JSON array in the answer to {uri}")
                yield (*asked, uri, reply.status, reply.body)


def results_source(transport: SV.Transport, secret: SV.SecretProvider) -> type[DataSource]:
    """The data source over a transport and a secret provider, to be registered with a session.

    Its options are ``base`` (the service's address), ``org``, ``sites``
    (comma-separated), ``min_date`` and ``max_date`` (yyyy-MM-dd, both included)
    and ``user``; ``batch_size``, ``max_attempts`` and ``retry_wait`` are
    optional.  Each row is one answered request with its unchanged body.  A request that
    stays unanswered, or an answer that is no JSON array, fails the job: no part
    of the range goes missing unnoticed.
    """

    class ResultsSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return "org_id string, location_ids string, min_date string, max_date string, uri string, status_code int, body string"

        def reader(self, schema) -> ResultsReader:
            return ResultsReader(self.options, transport, secret)

    return ResultsSource


def load_activities(spark: SparkSession, transport: SV.Transport, secret: SV.SecretProvider, **options: str | int | float) -> DataFrame:
    """Activities of an organisation's sites between two days, straight from the service.

    The options are those of ``results_source``.  Every action asks the service again, so
    store what is used more than once.
    """
    spark.dataSource.register(results_source(transport, secret))
    answers = spark.read.format(FORMAT).options(**options).load()
    return typed_activities(parse_bodies(answers, keep=("org_id", "uri")))
