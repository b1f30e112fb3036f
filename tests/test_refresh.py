import json
import os

from pyspark.sql import functions as F
from riffle.operators.results import clean_samples
from riffle.plans import ingest as I
from riffle.sources import responses as RS
from tests.helpers import normalise

RESPONSES = "response_id long, request_id long, status_code int, body string, received_at timestamp"


def test_nested_payload_to_samples(spark):
    # A made-up response body with three activities.
    body = json.dumps([
        {"MonitoringLocationIdentifier": "S-1", "StartDate": "2023-01-03", "Results": [
            {"CharacteristicName": "Escherichia coli", "StatisticalBaseCode": "", "ResultValue": "<1"},
            {"CharacteristicName": "Escherichia coli", "StatisticalBaseCode": "Geometric Mean", "ResultValue": "40"},
            {"CharacteristicName": "Total Coliform", "StatisticalBaseCode": "", "ResultValue": "900"}]},
        {"MonitoringLocationIdentifier": "S-2", "StartDate": "2023-01-03", "Results": []},
        {"MonitoringLocationIdentifier": "S-2", "StartDate": "2023-01-10T23:30:00-08:00", "Results": [
            {"CharacteristicName": "Escherichia coli", "StatisticalBaseCode": "", "ResultValue": ">2419.6"},
            {"CharacteristicName": "Escherichia coli", "StatisticalBaseCode": "", "ResultValue": "ND"},
            {"CharacteristicName": "Escherichia coli", "ResultValue": 12}]},
    ])
    responses = spark.createDataFrame([(1, 1, 200, body, None)], RESPONSES)
    activities = RS.typed_activities(RS.parse_bodies(responses))
    assert [r.activity_no for r in activities.orderBy("activity_no").collect()] == [1, 2, 3]
    samples = normalise(tuple(r) for r in clean_samples(activities).collect())
    import datetime as dt
    assert samples == normalise([
        ("S-1", dt.date(2023, 1, 3), 1.0),
        ("S-2", dt.date(2023, 1, 10), 2419.6),
        ("S-2", dt.date(2023, 1, 10), None),
    ])


def test_quarantine_reasons(spark):
    # Made-up bodies: a refusal, a cut-off array, an object, an empty array.
    rows = [
        (1, 1, 403, '{"Message": "Request signature was not accepted."}', None),
        (2, 2, 200, '[{"ActivityIdentifier": "A-1"', None),
        (3, 3, 200, '{"ActivityIdentifier": "A-1"}', None),
        (4, 4, 200, " [ ] ", None),
        (5, 5, 200, None, None),
        (6, 6, 500, "<html>oops</html>", None),
        (7, 7, 200, '[{"ActivityIdentifier": "A-2"}] trailing', None),
    ]
    got = {r.response_id: (r.reason, r.body_chars) for r in RS.quarantine(spark.createDataFrame(rows, RESPONSES)).collect()}
    assert got == {
        1: ("status", 50),
        2: ("invalid_json", 29),
        3: ("not_array", 29),
        5: ("invalid_json", None),
        6: ("status", 17),
        7: ("invalid_json", 40),
    }


def test_change_date_is_utc_instant(spark):
    df = spark.createDataFrame([("2020-10-06T23:09:32",), ("2020-10-06",), (None,)], "t string")
    got = [r.ts for r in df.select(RS.parse_change_date(F.col("t")).alias("ts")).collect()]
    assert got[1] is None and got[2] is None
    assert df.select(F.date_format(RS.parse_change_date(F.col("t")), "yyyy-MM-dd HH:mm:ss").alias("x")).first().x == "2020-10-06 23:09:32"


def test_ingest_publishes_versions(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    first = I.ingest_responses(spark, folder, output=scratch)
    second = I.ingest_responses(spark, folder, output=scratch)
    assert normalise((r.response_id, r.activity_no) for r in first.collect()) == normalise(
        (r.response_id, r.activity_no) for r in second.collect()
    )
    assert first.count() == I.ingest_responses(spark, folder).count()
