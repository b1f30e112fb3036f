import base64
import datetime as dt
import json

import pytest

from riffle.sources import results_reader as RR
from riffle.sources import service as SV

# Made-up credentials, sites and answers for the tests.
SECRET = base64.b64encode(bytes(range(64))).decode()
OPTIONS = dict(base="https://example.invalid", org="ORG", sites="S-3,S-1, S-2", min_date="2021-09-01", max_date="2022-10-02", user="demo", retry_wait=0)


def answer_second_call(uri, headers, attempt):
    """Made-up service: refuses each first call, then answers one activity per site."""
    assert headers["X-Signature"] == SV.signature(SECRET, "demo", headers["X-Stamp"], uri)
    if attempt == 1:
        return SV.Reply(403, '{"Message": "refused"}')
    sites = uri.split("MonitoringLocationIdentifiersCsv=")[1].split("&")[0].split(",")
    return SV.Reply(200, json.dumps([{"MonitoringLocationIdentifier": s, "ActivityIdentifier": uri[-10:]} for s in sites]))


def test_water_years_cover_every_day_once():
    years = list(RR.water_years(dt.date(2021, 9, 1), dt.date(2022, 10, 2)))
    assert [(str(a), str(b)) for a, b in years] == [("2021-09-01", "2021-09-30"), ("2021-10-01", "2022-09-30"), ("2022-10-01", "2022-10-02")]
    assert list(RR.water_years(dt.date(2022, 1, 2), dt.date(2022, 1, 1))) == []


def test_one_partition_per_request(spark):
    spark.dataSource.register(RR.results_source(answer_second_call, lambda: SECRET))
    answers = spark.read.format(RR.FORMAT).options(**OPTIONS, batch_size=2).load()
    assert answers.rdd.getNumPartitions() == 6
    rows = answers.collect()
    assert {r.location_ids for r in rows} == {"S-1,S-2", "S-3"} and len(rows) == 6
    built = answers.select(SV.request_uri(OPTIONS["base"], *(answers[c] for c in ("org_id", "location_ids", "min_date", "max_date")))).collect()
    assert [r[0] for r in built] == [r.uri for r in rows]


def test_activities_are_loaded_after_a_refusal(spark):
    found = RR.load_activities(spark, answer_second_call, lambda: SECRET, **OPTIONS)
    assert sorted((r.ActivityIdentifier, r.MonitoringLocationIdentifier) for r in found.collect()) == sorted(
        (day, site) for day in ("09-30-2021", "09-30-2022", "10-02-2022") for site in ("S-1", "S-2", "S-3")
    )
    none = RR.load_activities(spark, answer_second_call, lambda: SECRET, **OPTIONS | {"max_date": "2020-01-01"})
    assert none.count() == 0


@pytest.mark.parametrize("reply", [SV.Reply(500, None), SV.Reply(None, None), SV.Reply(200, "[{"), SV.Reply(200, None)])
def test_unanswered_requests_fail_the_job(spark, reply):
    with pytest.raises(Exception, match="no answer from the results service|no JSON array"):
        RR.load_activities(spark, lambda *_: reply, lambda: SECRET, **OPTIONS).collect()


def test_missing_options_are_named(spark):
    with pytest.raises(Exception, match="sites, user"):
        RR.load_activities(spark, answer_second_call, lambda: SECRET, **{k: v for k, v in OPTIONS.items() if k not in ("sites", "user")}).collect()
