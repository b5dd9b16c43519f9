"""Generate alerts for machines that become critical and identify the most anomalous sensors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.aggregates import last_by_arrival
from wearwatch.functions.sensors import sensor_literal_array, sensor_name
from wearwatch.functions.times import hours_between
from wearwatch.operators.messages import decode_readings
from wearwatch.operators.ordered import OrderedRows, last_non_null, previous, total
from wearwatch.operators.profile import SensorStatistics
from wearwatch.schema import ARRIVAL_ORDER, ENVELOPE, ENVELOPE_SCHEMA, POSITION
from wearwatch.sources.scratch import materialize

ALERT_SCHEMA = f"mid string, alert_no bigint, {ENVELOPE_SCHEMA}, rul double"
ALERT_STATE_SCHEMA = "mid string, critical boolean, alerts bigint"


def track_alerts(
    predictions: DataFrame, state: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the alerts raised by the predictions and the updated state for the next batch.

    A machine alerts when it becomes critical and cannot alert again until it returns to normal,
    which suppresses flapping around the threshold. Warning and NaN predictions are ignored.
    """
    transitions = _find_status_transitions(predictions, state)
    return (
        transitions.filter("raises").select("mid", "alert_no", *ENVELOPE, "rul"),
        transitions.groupBy("mid").agg(
            last_by_arrival("critical").alias("critical"),
            F.max("alert_no").alias("alerts"),
        ),
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest alert state for each machine.

    The alert count never decreases, and for a given count the recovered state follows the critical one.
    """
    latest = F.max(F.struct("alerts", (~F.col("critical")).alias("recovered")))
    return states.groupBy("mid").agg(
        (~latest["recovered"]).alias("critical"), latest["alerts"].alias("alerts")
    )


def resolution_times(predictions: DataFrame) -> DataFrame:
    """Return when each alert's machine returned to normal and the hours elapsed; both are null for open alerts."""
    raised_at = F.min("record_ts")
    resolved_at = F.max(F.when(~F.col("critical"), F.col("record_ts")))
    return (
        _find_status_transitions(predictions)
        .filter(F.col("alert_no") > 0)
        .groupBy("mid", "alert_no")
        .agg(
            raised_at.alias("raised_at"),
            resolved_at.alias("resolved_at"),
            hours_between(raised_at, resolved_at).alias("hours_to_resolve"),
        )
    )


def explain_alerts(
    alerts: DataFrame,
    sensor_messages: DataFrame,
    healthy_stats: SensorStatistics,
    top_n: int = 3,
) -> DataFrame:
    """Return the `top_n` sensors by absolute z-score in the machine's latest reading as of each alert.

    Z-scores are relative to `healthy_stats`. Sensor values are decoded only for readings matched by the as-of join.
    """
    matches = materialize(
        _join_readings_as_of(
            alerts, decode_readings(sensor_messages, with_sensors=False)
        )
    )
    readings = decode_readings(matches.join(sensor_messages, list(POSITION)))
    means = sensor_literal_array(healthy_stats.mean)
    stddevs = sensor_literal_array(healthy_stats.std)

    def score_sensor(value: Column, position: Column) -> Column:
        z_score = F.try_divide(value - F.get(means, position), F.get(stddevs, position))
        return F.struct(
            (-F.abs(z_score)).alias("closeness"),
            position.alias("sensor_pos"),
            value.alias("sensor_value"),
            z_score.alias("z_score"),
        )

    ranked = F.sort_array(
        F.filter(
            F.transform("sensors", score_sensor),
            lambda sensor: sensor["z_score"].isNotNull(),
        )
    )
    top_sensors = readings.select(
        "mid", "alert_no", "record_ts", F.posexplode(F.slice(ranked, 1, top_n))
    )
    return top_sensors.select(
        "mid",
        "alert_no",
        (F.col("pos") + 1).alias("deviation_rank"),
        F.col("record_ts").alias("reading_at"),
        sensor_name("col.sensor_pos"),
        "col.sensor_value",
        "col.z_score",
    )


def _find_status_transitions(
    predictions: DataFrame, state: DataFrame | None = None
) -> DataFrame:
    """Return each machine's transitions to critical or normal, with its latest alert number at that point."""
    critical_or_normal = predictions.filter(
        (F.col("status") != "warning") & ~F.isnan("rul")
    )
    events = critical_or_normal.select(
        "mid",
        *ENVELOPE,
        "rul",
        (F.col("status") == "critical").alias("critical"),
        F.lit(0).alias("alerts"),
    )
    if state is not None:
        # State rows have null envelope columns, so they sort before all of the machine's messages.
        events = events.unionByName(state, allowMissingColumns=True)
    is_transition = ~F.col("critical").eqNullSafe(F.col("was_critical"))
    raises_alert = is_transition & F.col("critical") & F.col("record_ts").isNotNull()
    numbered = (
        OrderedRows.of(events, ["mid"], ARRIVAL_ORDER)
        .look_back(was_critical=previous(F.col("critical")))
        .with_columns(
            raises=raises_alert, alerts=F.col("alerts") + raises_alert.cast("bigint")
        )
        .look_back(earlier=total(F.col("alerts")))
        .with_columns(alert_no=F.col("earlier") + F.col("alerts"))
    )
    return materialize(
        numbered.rows.filter(is_transition).select(
            "mid", *ENVELOPE, "rul", "critical", "raises", "alert_no"
        )
    )


def _join_readings_as_of(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """As-of join each alert to the partition and offset of its machine's latest reading at or before the alert."""
    timeline = readings.select("mid", *ENVELOPE).unionByName(
        alerts.select("mid", "record_ts", "alert_no"), allowMissingColumns=True
    )
    # Readings have a null alert_no, so they sort before alerts with the same timestamp.
    ordered = OrderedRows.of(timeline, ["mid"], ["record_ts", "alert_no", *POSITION])
    matched = ordered.look_back(
        reading=last_non_null(F.when(F.isnull("alert_no"), F.struct(*POSITION)))
    ).rows
    return matched.filter(F.isnotnull("alert_no") & F.isnotnull("reading")).select(
        "mid", "alert_no", "reading.*"
    )
