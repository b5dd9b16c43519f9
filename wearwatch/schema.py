"""Column names and sort keys shared by all jobs."""

# The 50 sensor channels of a reading, in wire format order. The rig has no channel 15.
SENSORS = tuple(f"sensor_{channel:02d}" for channel in range(51) if channel != 15)

# Label columns for model training.
HOURS = "hours_remaining_healthy"
FAILURE = "machine_failure_in_24hrs"

# The log is sorted by its raw timestamp string, nulls first; the line number breaks ties.
LOG_ORDER = ("ts_text", "line_no")

# A message is identified by its partition and offset. The envelope adds the time it arrived in the topic.
POSITION = ("partition_id", "msg_offset")
ENVELOPE = (*POSITION, "record_ts")
ARRIVAL_ORDER = ("record_ts", *POSITION)

ENVELOPE_SCHEMA = "partition_id bigint, msg_offset bigint, record_ts timestamp"
MESSAGE_SCHEMA = f"{ENVELOPE_SCHEMA}, msg_key binary, payload binary"


def sensor_names(count: int) -> tuple[str, ...]:
    """Return names for positional sensor columns: `SENSORS` if the count matches, otherwise numbered from 0."""
    return (
        SENSORS
        if count == len(SENSORS)
        else tuple(f"sensor_{index:02d}" for index in range(count))
    )
