"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

RESULT_FIELDS = (
    "CharacteristicName",
    "StatisticalBaseCode",
    "ResultValue",
    "ResultMeasureUnit",
    "ResultDetectionCondition",
    "ResultStatusIdentifier",
    "ResultComment",
)

RESULT = T.StructType([T.StructField(f, T.StringType()) for f in RESULT_FIELDS])

ACTIVITY_TEXT_FIELDS = (
    "ActivityIdentifier",
    "OrganizationIdentifier",
    "MonitoringLocationIdentifier",
    "ActivityTypeCode",
    "StartDate",
    "StartTime",
)

ACTIVITY_COLUMNS = ACTIVITY_TEXT_FIELDS + ("LastChangeDate", "Results")

# Stored activities: one sampling event with its nested lab results.
ACTIVITY = T.StructType(
    [T.StructField(f, T.StringType()) for f in ACTIVITY_TEXT_FIELDS]
    + [
        T.StructField("LastChangeDate", T.TimestampType()),
        T.StructField("Results", T.ArrayType(RESULT)),
    ]
)

# An activity object inside a service response body: every field is text.
RESPONSE_ACTIVITY = T.StructType(
    [T.StructField(f, T.StringType()) for f in ACTIVITY_TEXT_FIELDS]
    + [
        T.StructField("LastChangeDate", T.StringType()),
        T.StructField("Results", T.ArrayType(RESULT)),
    ]
)

SAMPLES = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
    ]
)

GEOMEANS = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("gmean", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

# Bodies received from the results service.
RAW_RESPONSE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
