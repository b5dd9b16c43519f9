"""The JSON messages on the sensor and prediction topics. Everything here also works on streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.health import health_band
from wearwatch.functions.numbers import nullify_non_finite_elements, parse_decimal
from wearwatch.functions.sensors import sensor_array
from wearwatch.functions.times import parse_timestamp
from wearwatch.operators.rows import with_pushdown_barrier
from wearwatch.schema import ENVELOPE, POSITION, SENSORS

ACCEPTED = "accepted"

# The keys of the two kinds of message. Senders may quote `rul_pred`, so it is read as text.
_READING_FIELDS = "MID string, seq_id bigint, timestamp string"
_SENSOR_FIELDS = ", ".join(f"{name} double" for name in SENSORS)
_PREDICTION_FIELDS = (
    "MID string, timestamp string, status_label string, rul_pred string"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unread",
}
# Read as text, a bare NaN or Infinity comes back inside quotes.
_NON_FINITE_PATTERN = r'^("?) *(NaN|[+-]?Infinity) *\1\z'


def inspect_readings(messages: DataFrame, with_sensors: bool = True) -> DataFrame:
    """Every sensor message with its decoded fields and its `outcome`: accepted, or why not.

    A sensor that is absent, null, quoted or not finite is null and spoils no other field; of one
    that is given twice, the last number counts. Jobs that need no sensors save time by saying so.
    """
    fields = f"{_READING_FIELDS}, {_SENSOR_FIELDS}" if with_sensors else _READING_FIELDS
    machine = F.col("body.MID")
    sent_at = F.col("body.timestamp")
    outcome = (
        _parse_failure_reason()
        .when(machine.isNull(), "no_machine")
        .when(sent_at.isNull(), "no_timestamp")
    )
    decoded = {
        "outcome": outcome.otherwise(ACCEPTED),
        "mid": F.trim(machine),
        "ts_text": F.trim(sent_at),
        "event_time": parse_timestamp(sent_at),
        "seq_id": F.col("body.seq_id"),
    }
    inspected = _parse_payload(messages, fields).withColumns(decoded)
    if with_sensors:
        packed = inspected.withColumn("sensors", sensor_array("body."))
        inspected = packed.withColumn(
            "sensors", nullify_non_finite_elements(F.col("sensors"))
        )
    return inspected.drop("body", "readable")


def decode_readings(messages: DataFrame, with_sensors: bool = True) -> DataFrame:
    """The readings: JSON objects with a machine name and a timestamp, however odd those are."""
    return accepted(inspect_readings(messages, with_sensors))


def decode_machine_readings(
    messages: DataFrame, with_sensors: bool = True
) -> DataFrame:
    """The readings that can be credited to a machine, because its name is not blank."""
    return decode_readings(messages, with_sensors).filter(F.col("mid") != "")


def decode_raw_readings(messages: DataFrame) -> DataFrame:
    """The key and fields of well-formed sensor messages, with nothing trimmed or left out."""
    body = F.from_json(
        F.col("payload").cast("string"), f"{_READING_FIELDS}, {_SENSOR_FIELDS}"
    )
    return messages.withColumn("body", body).select(
        F.col("msg_key").cast("string"),
        F.col("body.MID").alias("mid"),
        "body.seq_id",
        F.col("body.timestamp").alias("ts_text"),
        sensor_array("body.").alias("sensors"),
    )


def decode_raw_predictions(messages: DataFrame, *keep: str) -> DataFrame:
    """The fields of well-formed prediction messages, with nothing trimmed or left out."""
    return messages.withColumn(
        "body", F.from_json(F.col("payload").cast("string"), _PREDICTION_FIELDS)
    ).select(
        *POSITION,
        *keep,
        F.col("body.MID").alias("mid"),
        F.col("body.timestamp").alias("ts_text"),
        "body.status_label",
        F.col("body.rul_pred").try_cast("double").alias("rul_pred"),
    )


def inspect_predictions(messages: DataFrame) -> DataFrame:
    """Every prediction message with its decoded fields and its `outcome`: accepted, or why not."""
    machine = F.col("body.MID")
    hours = F.col("body.rul_pred")
    rul = F.coalesce(
        parse_decimal(hours),
        F.regexp_extract(hours, _NON_FINITE_PATTERN, 2).try_cast("double"),
    )
    outcome = (
        _parse_failure_reason()
        .when(machine.isNull() | (machine == ""), "no_machine")
        .when(F.isnull("rul"), "no_rul")
    )
    return with_pushdown_barrier(
        _parse_payload(messages, _PREDICTION_FIELDS), "rul", rul
    ).select(
        *messages.columns,
        outcome.otherwise(ACCEPTED).alias("outcome"),
        machine.alias("mid"),
        F.col("body.timestamp").alias("ts_text"),
        parse_timestamp(F.col("body.timestamp")).alias("event_time"),
        "rul",
        F.coalesce("body.status_label", F.lit("normal")).alias("original_status"),
        health_band(F.col("rul")).alias("status"),
    )


def decode_predictions(messages: DataFrame) -> DataFrame:
    """The predictions with a machine name, kept as sent, and a numeric RUL; NaN and negatives pass."""
    return accepted(inspect_predictions(messages))


def accepted(inspected: DataFrame) -> DataFrame:
    """The envelope and decoded fields of the inspected messages that are usable."""
    return inspected.filter(F.col("outcome") == ACCEPTED).drop(
        "outcome", "msg_key", "payload"
    )


def audit_trail(messages: DataFrame) -> DataFrame:
    """For every sensor message, readable or not: which machine and number arrived where and when."""
    readable = F.col("readable")
    return _parse_payload(messages, "MID string, seq_id bigint").select(
        *ENVELOPE,
        F.try_validate_utf8(F.col("msg_key").cast("string")).alias("msg_key"),
        readable,
        F.when(readable, F.col("body.MID")).alias("mid"),
        F.when(readable, F.col("body.seq_id")).alias("seq_id"),
    )


def machine_key() -> Column:
    """The `msg_key` of both kinds of message, which keeps a machine in one partition."""
    return F.col("mid").cast("binary").alias("msg_key")


def reading_payload() -> Column:
    """The `payload` of a sensor message. The true RUL is never part of it."""
    sensors = (
        f"sensors[{position}] AS {name}" for position, name in enumerate(SENSORS)
    )
    return _encode_payload(
        "mid AS MID", "seq_id", "coalesce(ts_text, '') AS timestamp", *sensors
    )


def prediction_payload() -> Column:
    """The `payload` of a prediction message."""
    return _encode_payload(
        "mid AS MID", "ts_text AS timestamp", "status_label", "rul_pred"
    )


def encode_predictions(scored: DataFrame) -> DataFrame:
    """A prediction message for each scored reading, under its envelope and with any `model_version` beside it."""
    version = ["model_version"] if "model_version" in scored.columns else []
    return scored.select(*ENVELOPE, machine_key(), prediction_payload(), *version)


def _encode_payload(*fields: str) -> Column:
    body = F.to_json(
        F.expr(f"struct({', '.join(fields)})"), {"ignoreNullFields": "false"}
    )
    return body.cast("binary").alias("payload")


def _parse_payload(messages: DataFrame, fields: str) -> DataFrame:
    """Add the struct `body`, and `readable`: whether the payload is exactly one UTF-8 JSON object.

    `from_json` flags a mistyped field just like broken syntax, and overlooks text after the object.
    So the few payloads that are flagged, or that go on after a closing brace, get a second look.
    """
    text = F.col("payload").cast("string")
    parsed = with_pushdown_barrier(
        messages,
        "body",
        F.from_json(text, f"{fields}, unread string", _STRICT_JSON_OPTIONS),
    )
    all_but_last_byte = F.substring("payload", 1, F.length("payload") - 1).cast(
        "string"
    )
    plainly_whole = (
        F.col("body").isNotNull()
        & F.col("body.unread").isNull()
        & ~all_but_last_byte.contains("}")
    )
    readable = F.is_valid_utf8(text) & (plainly_whole | _is_single_json_object(text))
    return parsed.withColumn("readable", F.coalesce(readable, F.lit(False)))


def _is_single_json_object(text: Column) -> Column:
    """Whether, in an array, the text is an object that is followed at once by a marker it cannot contain."""
    digest = F.xxhash64(text).cast("string")
    marked = F.concat(F.lit("["), text, F.lit(',{"digest":'), digest, F.lit("}]"))
    elements = F.from_json(
        marked, "array<struct<digest: string>>", _STRICT_JSON_OPTIONS
    )
    return F.exists(
        F.array(elements),
        lambda pair: F.isnotnull(F.get(pair, 0)) & (F.get(pair, 1)["digest"] == digest),
    )


def _parse_failure_reason() -> Column:
    return F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "empty").when(
        ~F.col("readable"), "malformed"
    )
