"""Schema and column constants for the lookup table."""

from pyspark.sql.types import (
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AGENT = "user_agent"
LAST_SEEN = "last_seen_timestamp"
UNKNOWN = "Unknown"
CATEGORIES = ("Mobile", "Tablet", "Desktop", "Bot", UNKNOWN)
HUMAN_CATEGORIES = ("Desktop", "Mobile", "Tablet")

# Use an explicit schema instead of inference so that versions such as '17.10' remain strings.
LOOKUP_SCHEMA = StructType(
    [
        StructField(AGENT, StringType()),
        StructField("device_browser", StringType()),
        StructField("device_browser_version", StringType()),
        StructField("device_os", StringType()),
        StructField("device_os_version", StringType()),
        StructField("device_brand", StringType()),
        StructField("device_model", StringType()),
        StructField("device_is_touch_capable", BooleanType()),
        StructField("is_bot", BooleanType()),
        StructField("device_category", StringType()),
        StructField(LAST_SEEN, TimestampNTZType()),
    ]
)
LOOKUP_COLUMNS = tuple(LOOKUP_SCHEMA.names)
ATTRIBUTES = LOOKUP_COLUMNS[1:-1]
FLAGS = ("device_is_touch_capable", "is_bot")
