"""Tests for operational jobs: archiving, repair, retraining, per-rig training and anomaly detection."""

import csv
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    make_messages_df,
    make_prediction_payload,
    make_reading_payload,
    make_timestamp_text,
)
from tests.compare import collect_sorted_rows
from tests.test_exports import write_exports
from wearwatch.jobs.archive import PredictionArchive
from wearwatch.jobs.repair import (
    get_history_with_current_flag,
    repair_missing_predictions,
)
from wearwatch.jobs.rigs import train_rigs
from wearwatch.operators.messages import decode_predictions, decode_readings
from wearwatch.plans import inputs, scoring, streams
from wearwatch.schema import ARRIVAL_ORDER, FAILURE, HOURS, POSITION
from wearwatch.session import settings_changed
from wearwatch.sources.tables import SnapshotTable
from wearwatch.streaming.monitor import FleetTables


def test_archive_rolls_up_old_days_and_loads_idempotently(spark, tmp_path):
    days_and_ruls = [
        (0, 10),
        (0.5, "NaN"),
        (2, 50),
        (9, 70),
        (0.2, 60),
        (1.9, 1),
        (1.8, 3),
    ]
    predictions_df = decode_predictions(
        make_messages_df(
            spark,
            [
                (at(days=day), make_prediction_payload("a", rul))
                for day, rul in days_and_ruls
            ],
        )
    )
    archive = PredictionArchive(spark, str(tmp_path), messages=1)
    for load_id, offsets in [(0, (0, 1)), (1, (2, 3)), (2, (4, 5, 6)), (2, (4, 5, 6))]:
        archive.add(predictions_df.where(F.col("msg_offset").isin(*offsets)), load_id)
    assert collect_sorted_rows(
        archive.overview(),
        "msg_offset",
        "tier",
        "messages",
        "critical_messages",
        "mean_rul",
    ) == [
        (1, "daily", 3, 1, 35),
        (2, "detail", 1, 0, 50),
        (3, "detail", 1, 0, 70),
        (5, "daily", 2, 2, 2),
    ]


def test_repair_retry_is_idempotent_and_prefers_received_predictions_on_ties(
    spark, awkward, tmp_path, monkeypatch
):
    tables = FleetTables(spark, str(tmp_path))
    models = inputs.load_latest_models(spark, awkward)
    tables.record(
        decode_predictions(
            make_messages_df(
                spark, [(at(), make_prediction_payload("a", -5, timestamp="1"))]
            )
        ),
        0,
    )
    messages_df = make_messages_df(
        spark,
        [
            (at(), make_reading_payload(mid, ts_text))
            for mid, ts_text in ("a1", "a2", "b1", "b1", " 1")
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(SnapshotTable, "replace", None)
        repair_missing_predictions(tables, messages_df, models)
    repair_missing_predictions(tables, messages_df, models)
    assert collect_sorted_rows(
        get_history_with_current_flag(tables),
        "origin",
        "msg_offset",
        "mid",
        "is_current",
    ) == [
        ("received", 0, "a", True),
        ("repaired", 1, "a", False),
        ("repaired", 2, "b", True),
    ]
    assert collect_sorted_rows(tables.summary(), "total", "messages") == [(2, 3)]


def test_running_service_switches_to_retrained_forests(spark, small_data):
    readings_df = decode_readings(inputs.sensor_messages(spark, small_data))
    baseline_df = scoring.score_readings_batch(spark, small_data).selectExpr(
        *POSITION, "rul_pred AS old", "status_label AS label"
    )
    served_df = streams.retrain_while_serving(spark, small_data).join(
        baseline_df, list(POSITION)
    )
    flags_df = readings_df.select(
        *ARRIVAL_ORDER, F.forall("sensors", F.isnotnull).alias("is_full")
    )
    flags_df = flags_df.withColumn(
        "is_later", F.col("record_ts") >= F.lit(streams.RETRAIN_AT)
    )
    result_pdf = (
        served_df.join(flags_df, list(POSITION)).orderBy(*ARRIVAL_ORDER).toPandas()
    )
    assert len(result_pdf) == readings_df.count() and 0 < result_pdf.is_later.mean() < 1
    assert (
        result_pdf.model_version
        == inputs.load_latest_models(spark, small_data).version + result_pdf.is_later
    ).all()
    assert (
        result_pdf.is_current
        == (~result_pdf.mid.duplicated(keep="last") & (result_pdf.mid != ""))
    ).all()
    assert ((result_pdf.rul_pred == result_pdf.old) == ~result_pdf.is_later).all()
    retrained_pdf = result_pdf[result_pdf.is_later & result_pdf.is_full]
    assert (
        retrained_pdf.rul_pred.corr(retrained_pdf.old) >= 0.8
        and (retrained_pdf.status_label == retrained_pdf.label).mean() >= 0.85
    )


def test_groups_exports_by_sensor_count_and_trains_forests_per_group(spark, tmp_path):
    ruls = [*range(60, 20, -1), *range(45, 5, -1)]
    two_sensor_lines = [
        f"{n},{make_timestamp_text(hours=n)},{rul * 2},{-rul},{rul}"
        for n, rul in enumerate(ruls)
    ]
    files = {
        "b.csv": ["i,t,x,y,rul", "", *two_sensor_lines[:50]],
        "a.csv": [",,,,", *two_sensor_lines[50:]],
        "one.csv": ["i,t,x,rul", "0,t"],
    }
    input_dir = write_exports(
        tmp_path / "in", files | {"none.csv": ["i,t,rul", "0,t,1"]}
    )
    output_dir = tmp_path / "out"
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        *lines, incomplete_line = collect_sorted_rows(
            train_rigs(spark, input_dir, str(output_dir))
        )

    def get_expected_split(file_name, line_no):
        return (
            "train"
            if int(
                hashlib.md5(f"74:{file_name}:{line_no}".encode()).hexdigest()[:8], 16
            )
            % 5
            else "test"
        )

    positions = [("b.csv", n + 2) if n < 50 else ("a.csv", n - 49) for n in range(80)]
    expected = [
        (
            *positions[n],
            2,
            f"M{1 + n // 40}",
            rul,
            rul < 24,
            get_expected_split(*positions[n]),
        )
        for n, rul in enumerate(ruls)
    ]
    assert [line[:7] for line in lines] == sorted(expected)
    *_, rul_true, failure_true, _, rul_pred, failure_prob = map(np.array, zip(*lines))
    assert (
        np.mean(np.square(rul_pred - rul_true)) < 0.02 * np.var(rul_true)
        and np.mean((failure_prob > 0.5) == failure_true) >= 0.95
    )
    assert incomplete_line == ("one.csv", 1, 1, "M1", None, 0, None, None, None)
    assert collect_sorted_rows(
        SnapshotTable(spark, f"{output_dir}/files").read().where("NOT accepted"),
        "file_name",
    ) == [("none.csv",)]
    correlations = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/sensors=2/correlation")
    )
    assert correlations == [
        ("sensor_00", 80, pytest.approx(1)),
        ("sensor_01", 80, pytest.approx(-1)),
    ]
    header = next(
        csv.reader(
            next(output_dir.glob("sensors=2/prepared/*.csv")).read_text().splitlines()
        )
    )
    assert header == [
        "line_no",
        "ts_text",
        "sensor_00",
        "sensor_01",
        HOURS,
        "machine_id",
        FAILURE,
    ]


@pytest.mark.parametrize("data", ["small_data", "awkward"])
def test_anomaly_scores_match_mahalanobis_reference_on_non_null_sensors(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    healthy = np.array(
        [
            sensors
            for hours, sensors in collect_sorted_rows(
                inputs.load_complete_lines(spark, data_dir), HOURS, "sensors"
            )
            if hours >= 100
        ]
    )
    has_variance = np.ptp(healthy, axis=0) > 0
    correlations = np.corrcoef(healthy[:, has_variance].T) + 0.01 * np.eye(
        has_variance.sum()
    )

    def score_reading(sensors):
        z = (np.array(sensors, float) - healthy.mean(axis=0))[
            has_variance
        ] / healthy.std(axis=0, ddof=1)[has_variance]
        is_present = ~np.isnan(z)
        return is_present.sum(), (
            z[is_present]
            @ np.linalg.solve(correlations[is_present][:, is_present], z[is_present])
            / is_present.sum()
            if is_present.any()
            else None
        )

    threshold = np.quantile(
        [score_reading(line)[1] for line in healthy], 0.99, method="inverted_cdf"
    )
    readings = collect_sorted_rows(
        decode_readings(inputs.sensor_messages(spark, data_dir)),
        *POSITION,
        "mid",
        "sensors",
    )
    for row, (*key, sensors) in zip(
        collect_sorted_rows(streams.detect_unusual_readings(spark, data_dir)),
        readings,
        strict=True,
    ):
        sensor_count, score = score_reading(sensors)
        assert row == (
            *key,
            sensor_count,
            pytest.approx(score),
            pytest.approx(threshold),
            bool(score and score > threshold),
        )


@pytest.mark.parametrize(
    "query", [streams.detect_unusual_readings, streams.retrain_while_serving]
)
def test_empty_input_returns_no_rows(spark, no_data, query):
    assert query(spark, no_data).isEmpty()
