"""Explicit schemas of the inputs and outputs.  Nothing is inferred on read."""

from pyspark.sql import types as T

_PASSENGER_FIELDS = [
    T.StructField("passenger_id", T.LongType()),
    T.StructField("survived", T.IntegerType()),
    T.StructField("pclass", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()),
    T.StructField("booked_at", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()),
]

LABELLED = T.StructType(_PASSENGER_FIELDS)
UNLABELLED = T.StructType([f for f in _PASSENGER_FIELDS if f.name != "survived"])
PASSENGER_COLUMNS = [f.name for f in _PASSENGER_FIELDS]

TITLE_MAP = T.StructType([
    T.StructField("raw_title", T.StringType()),
    T.StructField("title_class", T.StringType()),
])

CSV_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

ROSTER_COLUMNS = [
    "passenger_id", "is_train", "survived", "pclass", "name", "sex", "age", "sibsp",
    "parch", "ticket", "fare", "cabin", "embarked", "booked_at", "recorded_at",
]
