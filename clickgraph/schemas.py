"""Declared schemas. Nothing in the library infers a schema on read."""

from pyspark.sql import types as T

# One message of the click topic, as a broker delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The JSON payload as the producer writes it; every field is read as text and
# the click time is parsed afterwards by a strict rule.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("prev_title", T.StringType()),
        T.StructField("curr_title", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# A decoded click.
CLICK_SCHEMA = T.StructType(
    [
        T.StructField("prev_title", T.StringType()),
        T.StructField("curr_title", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Referrer-to-page click counts, as the monthly dump publishes them.
PAIR_SCHEMA = T.StructType(
    [
        T.StructField("prev_title", T.StringType()),
        T.StructField("curr_title", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)

PAIR_COLUMNS = [f.name for f in PAIR_SCHEMA.fields]

# The monthly dump as published, with page ids.
DUMP_SCHEMA = T.StructType(
    [
        T.StructField("prev_id", T.LongType()),
        T.StructField("curr_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("prev_title", T.StringType()),
        T.StructField("curr_title", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)
