"""Requests built from registered sites."""

import datetime as dt

from riffle.plans.fetch import requests_for_sites


def test_batches_and_water_years(spark):
    sites = spark.createDataFrame([("A", f"A-{i:02d}") for i in range(12)] + [("a", "a-1")], "org_id string, location_id string")
    got = requests_for_sites(sites, dt.date(2020, 11, 5), dt.date(2022, 3, 1), base="https://service").collect()
    batches = {(r.org_id, r.location_ids) for r in got}
    assert batches == {("A", ",".join(f"A-{i:02d}" for i in range(10))), ("A", "A-10,A-11"), ("a", "a-1")}
    years = {(r.min_date, r.max_date) for r in got}
    assert years == {("11-05-2020", "09-30-2021"), ("10-01-2021", "03-01-2022")}
    assert len(got) == 6
    assert (
        "https://service/api/ResultsVer1?OrganizationIdentifiersCsv=a&MonitoringLocationIdentifiersCsv=a-1"
        "&MinDate=11-05-2020&MaxDate=09-30-2021"
    ) in {r.uri for r in got}
