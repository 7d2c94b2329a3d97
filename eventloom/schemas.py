"""Declared schemas of the feeds, the raw record stream and the audit log."""

from pyspark.sql import types as T

#: Feed columns in the order every united or merged table uses.
UNION_COLUMNS = [
    "seq", "vin", "speed", "distance", "eventTime", "sourceType", "source",
    "attr21", "attr31", "attr32", "device_time", "arrival_ts",
]

_COMMON = [
    T.StructField("seq", T.LongType()),
    T.StructField("vin", T.StringType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("eventTime", T.LongType()),
    T.StructField("sourceType", T.IntegerType()),
    T.StructField("source", T.StringType()),
]

CAN_SCHEMA = T.StructType(_COMMON + [T.StructField("arrival_ts", T.TimestampType())])
IIS_SCHEMA = T.StructType(
    _COMMON + [T.StructField("attr21", T.IntegerType()), T.StructField("arrival_ts", T.TimestampType())]
)
SMS_SCHEMA = T.StructType(
    _COMMON
    + [
        T.StructField("attr31", T.IntegerType()),
        T.StructField("attr32", T.IntegerType()),
        T.StructField("device_time", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

FEED_SCHEMAS = {"can_feed": CAN_SCHEMA, "iis_feed": IIS_SCHEMA, "sms_feed": SMS_SCHEMA}

#: Raw records of the external JSON stream.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

#: Fields declared for a telemetry JSON object. ``eventTime`` is declared as
#: text because producers send it bare or quoted; it is validated separately.
TELEMETRY_JSON_FIELDS = [
    ("vin", "string"),
    ("speed", "int"),
    ("distance", "double"),
    ("eventTime", "integer_text"),
    ("sourceType", "int"),
    ("source", "string"),
    ("attr21", "int"),
    ("attr31", "int"),
    ("attr32", "int"),
    ("sentAt", "string"),
    ("pos.lat", "double"),
    ("pos.lon", "double"),
    ("fw", "string"),
]

#: The audit log the taps append to and the log queries read.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("log_seq", T.LongType()),
        T.StructField("log_ts", T.TimestampType()),
        T.StructField("level", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)
