"""Fixed schemas of the trip tables and of the raw trip CSV layout."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fields of a raw monthly trip CSV line, in file order.
RAW_CSV_FIELDS = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("RatecodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]

RAW_CSV_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_CSV_FIELDS])

# Header text that opens every raw trip file (a prefix is enough to recognise it).
CSV_HEADER_PREFIX = "VendorID,tpep_pickup_datetime,"

COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]

TRIP_RECORD_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.LongType(), True)]
    + [T.StructField(n, t, True) for n, t in RAW_CSV_FIELDS[:14]]
    + [T.StructField("PULocationID", T.IntegerType(), True),
       T.StructField("DOLocationID", T.IntegerType(), True),
       T.StructField("source_file", T.StringType(), True)]
)

LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

UNLABELLED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("vendor_id", T.IntegerType(), True),
    T.StructField("pickup_datetime", T.TimestampNTZType(), True),
    T.StructField("passenger_count", T.IntegerType(), True),
    T.StructField("pickup_longitude", T.DoubleType(), True),
    T.StructField("pickup_latitude", T.DoubleType(), True),
    T.StructField("dropoff_longitude", T.DoubleType(), True),
    T.StructField("dropoff_latitude", T.DoubleType(), True),
    T.StructField("store_and_fwd_flag", T.StringType(), True),
])
