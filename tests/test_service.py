import base64
import time

from riffle.sources import service as SV

# Made-up credentials for the test: the published test vector's secret.
SECRET = base64.b64encode(bytes(range(64))).decode()
URI = (
    "https://example.invalid/api/ResultsVer1?OrganizationIdentifiersCsv=ORG"
    "&MonitoringLocationIdentifiersCsv=S-1,S-2&MinDate=10-01-2022&MaxDate=09-30-2023"
)


def test_signature_vector():
    assert SV.signature(SECRET, "demo", "01/02/2024 03:04:05 PM", URI) == "KC9LLz05z7n32UUGM3FZ9soSkcygytEO0J3xGI7iLi4="


def test_sign_requests_keeps_secret_out(spark):
    calls = spark.createDataFrame(
        [(1, "demo", "01/02/2024 03:04:05 PM", URI)], "request_id long, user_login string, stamp string, uri string"
    )
    signed = SV.sign_requests(calls, lambda: SECRET)
    assert signed.first().x_signature == "KC9LLz05z7n32UUGM3FZ9soSkcygytEO0J3xGI7iLi4="
    plan = signed._jdf.queryExecution().toString()
    assert SECRET not in plan


def refuse_then_answer(uri, headers, attempt):
    """Made-up service: refuses the first call of a URI, answers the second;
    a URI containing 'never' is always refused."""
    assert headers["X-Signature"] == SV.signature(SECRET, headers["X-UserID"], headers["X-Stamp"], uri)
    if "never" in uri or attempt == 1:
        return SV.Reply(403, '{"Message": "Request signature was not accepted."}', "application/json")
    return SV.Reply(200, "[]", "application/json")


def test_fetch_retries_then_fails(spark):
    batches = spark.createDataFrame(
        [("ORG", "S-1", "10-01-2022", "09-30-2023", URI), ("ORG", "S-2", "10-01-2022", "09-30-2023", URI + "&never")],
        "org_id string, location_ids string, min_date string, max_date string, uri string",
    )
    rows = SV.fetch_batches(batches, refuse_then_answer, lambda: SECRET, "demo", max_attempts=3).collect()
    by_site = {}
    for r in rows:
        by_site.setdefault(r.location_ids, []).append((r.attempt, r.status_code, r.outcome))
    assert sorted(by_site["S-1"]) == [(1, 403, "retried"), (2, 200, "ok")]
    assert sorted(by_site["S-2"]) == [(1, 403, "retried"), (2, 403, "retried"), (3, 403, "failed")]


def test_request_uri(spark):
    row = spark.createDataFrame([("ORG", "S-1,S-2", "10-01-2022", "09-30-2023")], "o string, s string, a string, b string")
    from pyspark.sql import functions as F

    built = row.select(SV.request_uri("https://example.invalid", F.col("o"), F.col("s"), F.col("a"), F.col("b")).alias("u")).first().u
    assert built == URI


def test_calls_of_a_short_log_are_spread_over_tasks(spark, tmp_path):
    from riffle.plans.fetch import fetch_with_retries

    calls = [("ORG", f"S-{i}", "10-01-2022", "09-30-2023", f"{URI}&n={i}") for i in range(40)]
    spark.createDataFrame(calls, "org_id string, location_ids string, min_date string, max_date string, uri string").write.parquet(
        str(tmp_path / "api_requests.parquet")
    )
    rows = fetch_with_retries(spark, str(tmp_path), refuse_then_answer, lambda: SECRET, "demo", retry_wait=0)
    assert rows.count() == 80
    assert rows.rdd.glom().filter(len).count() > 1


def test_arrival_times_do_not_depend_on_the_session_time_zone(spark):
    batches = spark.createDataFrame(
        [("ORG", "S-1", "10-01-2022", "09-30-2023", URI)], "org_id string, location_ids string, min_date string, max_date string, uri string"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        arrived = SV.fetch_batches(batches, refuse_then_answer, lambda: SECRET, "demo", retry_wait=0).selectExpr("unix_seconds(received_at) AS at")
        assert all(abs(r.at - time.time()) < 600 for r in arrived.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
