"""Response bodies with odd contents keep every element.  All bodies are made up for the tests."""

import pytest

from riffle.sources import responses as RS

RESPONSES = "response_id long, request_id long, status_code int, body string"


def parsed(spark, body):
    rows = RS.parse_bodies(spark.createDataFrame([(1, 1, 200, body)], RESPONSES)).orderBy("activity_no").collect()
    return [(r.activity_no, r.ActivityIdentifier, r.Results and [x and x.ResultValue for x in r.Results]) for r in rows]


@pytest.mark.parametrize(
    "body, expected",
    [
        ('[1, {"ActivityIdentifier": "a"}, null]', [(1, None, None), (2, "a", None), (3, None, None)]),
        (
            '[{"ActivityIdentifier": "a", "Results": [7, {"ResultValue": " <1 "}, null]}]',
            [(1, "a", [None, " <1 ", None])],
        ),
        ('[{"ActivityIdentifier": "a", "x": 1, "x": 2}]', [(1, "a", None)]),
        ('[{"ActivityIdentifier": "a", "Results": {}}]', [(1, "a", None)]),
        ("[]", []),
    ],
)
def test_every_element_is_a_row(spark, body, expected):
    assert parsed(spark, body) == expected


def test_long_body_is_usable(spark):
    note = "x" * 20_000_000
    assert parsed(spark, f'[{{"ActivityIdentifier": "a", "Note": "{note}"}}]') == [(1, "a", None)]


@pytest.mark.parametrize("body", ["", " ", "[1]]", "[1], [2]", "[1] 2", "[01]", "[NaN]", "['a']", "[1", None])
def test_broken_text_is_invalid(spark, body):
    found = RS.quarantine(spark.createDataFrame([(1, 1, 200, body)], RESPONSES)).collect()
    assert [r.reason for r in found] == ["invalid_json"]
    assert parsed(spark, body) == []
