"""Check sketches and unsupervised models against brute-force results from NumPy and DuckDB."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.builders import make_log_line, make_raw_log_df
from tests.compare import assert_tables_equal, collect_sorted_rows
from wearwatch.models import neighbours, structure
from wearwatch.operators.delivery import estimate_active_machines
from wearwatch.operators.history import clean_lines
from wearwatch.operators.messages import decode_readings, decode_machine_readings
from wearwatch.operators.quantiles import sketch_quantiles
from wearwatch.plans import inputs, messages, sensors
from wearwatch.schema import ARRIVAL_ORDER, HOURS, SENSORS

ALL_DATASETS = pytest.mark.parametrize(
    "data_dir", ["small_data", "sample_data", "awkward"], indirect=True
)


@pytest.fixture
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_log_matrix(spark, data_dir):
    line_nos, values, hours = zip(
        *collect_sorted_rows(
            inputs.load_complete_lines(spark, data_dir), "line_no", "sensors", HOURS
        )
    )
    values = np.array(values)
    return np.array(line_nos), values, np.ptp(values, axis=0) > 0, np.array(hours)


def assert_near_rank(
    sorted_values: np.ndarray, estimate: float, quantile: float, tolerance: float
) -> None:
    min_rank = np.searchsorted(sorted_values, estimate, "left") + 1
    max_rank = np.searchsorted(sorted_values, estimate, "right")
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


@ALL_DATASETS
def test_sensor_quantiles_are_within_rank_tolerance(spark, data_dir):
    readings_df = decode_readings(inputs.sensor_messages(spark, data_dir))
    values = np.array(
        [
            row[-1]
            for row in collect_sorted_rows(readings_df, *ARRIVAL_ORDER, "sensors")
        ],
        dtype=float,
    )
    estimates = collect_sorted_rows(sensors.approx_sensor_quantiles(spark, data_dir))
    assert len(estimates) == 7 * len(SENSORS)
    for sensor, percentile, count, estimate in estimates:
        column = values[:, SENSORS.index(sensor)]
        sorted_values = np.sort(column[~np.isnan(column)])
        assert count == len(sorted_values)
        assert_near_rank(sorted_values, estimate, percentile / 100, count / 1_000 + 1)


def test_sketches_stay_accurate_when_input_exceeds_capacity(spark):
    row_count = 300_000
    readings_df = spark.range(row_count, numPartitions=5).selectExpr(
        f"array(double(id * 7919 % {row_count})) AS sensors",
        "string(id % 100000) AS mid",
        "timestamp_micros(0) AS record_ts",
    )
    for _, percentile, count, estimate in collect_sorted_rows(
        sketch_quantiles(readings_df)
    ):
        assert_near_rank(
            np.arange(row_count), estimate, percentile / 100, count / 1_000 + 1
        )
    (without_duplicates,), (with_duplicates,) = (
        collect_sorted_rows(estimate_active_machines(df), "machines")
        for df in (readings_df.limit(100_000), readings_df)
    )
    assert without_duplicates == with_duplicates == (pytest.approx(100_000, rel=0.05),)


@ALL_DATASETS
def test_delay_percentiles_are_within_rank_tolerance(spark, data_dir):
    readings_df = decode_readings(inputs.sensor_messages(spark, data_dir)).filter(
        "event_time IS NOT NULL"
    )
    delays_by_day = defaultdict(list)
    for arrival_time, event_time in collect_sorted_rows(
        readings_df, "record_ts", "event_time"
    ):
        delays_by_day[arrival_time.date()].append(
            (arrival_time - event_time) // timedelta(milliseconds=1)
        )
    report = collect_sorted_rows(messages.approx_arrival_delay(spark, data_dir))
    assert [day for day, *_ in report] == sorted(delays_by_day)
    for day, count, late_count, early_count, *estimates in report:
        sorted_delays = np.sort(delays_by_day[day])
        assert (count, late_count, early_count) == (
            len(sorted_delays),
            sum(sorted_delays > 600_000),
            sum(sorted_delays < -600_000),
        )
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_near_rank(sorted_delays, estimate, quantile, count / 500 + 1)


@ALL_DATASETS
def test_active_machine_estimates_are_within_five_percent(spark, data_dir):
    mids_by_day = defaultdict(list)
    for arrival_time, mid in collect_sorted_rows(
        decode_machine_readings(inputs.sensor_messages(spark, data_dir)),
        "record_ts",
        "mid",
    ):
        mids_by_day[arrival_time.date()].append(mid)
    report = collect_sorted_rows(messages.approx_active_machines(spark, data_dir))
    assert [day for day, *_ in report] == sorted(mids_by_day)
    for day, reading_count, daily_active, weekly_active in report:
        weekly_mids = {
            mid
            for days_ago in range(7)
            for mid in mids_by_day.get(day - timedelta(days_ago), [])
        }
        assert reading_count == len(mids_by_day[day])
        assert (daily_active, weekly_active) == pytest.approx(
            (len(set(mids_by_day[day])), len(weekly_mids)), rel=0.05, abs=2
        )


@ALL_DATASETS
def test_principal_components_are_top_eigenvectors(spark, data_dir):
    _, values, nonconstant_mask, _ = load_log_matrix(spark, data_dir)
    correlations = np.corrcoef(values[:, nonconstant_mask].T)
    result = collect_sorted_rows(sensors.sensor_principal_components(spark, data_dir))
    assert [row[:2] for row in result] == [
        (n, name) for n in range(1, 6) for name in np.array(SENSORS)[nonconstant_mask]
    ]
    loadings, eigenvalues, variance_ratios = np.array(
        [row[2:] for row in result]
    ).T.reshape(3, 5, -1)
    np.testing.assert_allclose(
        eigenvalues[:, 0], np.linalg.svd(correlations, compute_uv=False)[:5]
    )
    np.testing.assert_allclose(
        loadings @ correlations, eigenvalues * loadings, atol=1e-9
    )
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(5), atol=1e-9)
    np.testing.assert_allclose(variance_ratios, eigenvalues / nonconstant_mask.sum())
    assert (loadings.max(axis=1) >= -loadings.min(axis=1)).all()


@pytest.mark.parametrize("data_dir", ["small_data", "sample_data"], indirect=True)
def test_operating_mode_clustering_converges(spark, data_dir):
    line_nos, values, nonconstant_mask, _ = load_log_matrix(spark, data_dir)
    points = (values - values.mean(axis=0))[:, nonconstant_mask] / values.std(
        axis=0, ddof=1
    )[nonconstant_mask]
    clustered_line_nos, modes, distances = map(
        np.array,
        zip(*collect_sorted_rows(sensors.operating_mode_clusters(spark, data_dir))),
    )
    centroid_distances = np.stack(
        [
            np.linalg.norm(points - points[modes == mode].mean(axis=0), axis=1)
            for mode in range(1, 5)
        ]
    )
    assert (clustered_line_nos == line_nos).all()
    assert (np.diff(np.bincount(modes)[1:]) <= 0).all()
    np.testing.assert_allclose(
        distances, centroid_distances[modes - 1, np.arange(len(modes))], atol=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=0) + 1 == modes) >= 0.99
    assert np.square(distances).sum() <= 0.85 * np.square(points).sum()


@pytest.mark.parametrize(
    ("values", "sizes"),
    [([5] * 40, [40]), ([1] * 300 + [2, 2, 2, 3, 3, 10**6], [300, 3, 2, 1])],
)
def test_low_cardinality_input_gets_one_mode_per_distinct_point(spark, values, sizes):
    raw_df = make_raw_log_df(
        spark,
        [
            make_log_line(n, None, 1, sensor_00=str(value))
            for n, value in enumerate(values)
        ],
    )
    modes_df = structure.cluster_operating_modes(clean_lines(raw_df))
    assert collect_sorted_rows(modes_df.groupBy("mode_id").count()) == list(
        enumerate(sizes, start=1)
    )


@ALL_DATASETS
def test_similar_lines_are_approximate_nearest_neighbours(spark, data_dir):
    line_nos, values, nonconstant_mask, hours = load_log_matrix(spark, data_dir)
    stddevs = values.std(axis=0, ddof=1)[nonconstant_mask]
    readings = collect_sorted_rows(
        decode_machine_readings(inputs.sensor_messages(spark, data_dir)),
        *ARRIVAL_ORDER,
        "mid",
        "sensors",
    )
    latest_readings = {
        mid: reading for *_, mid, reading in readings if None not in reading
    }
    result = collect_sorted_rows(sensors.similar_history_lines(spark, data_dir))
    assert [row[:2] for row in result] == [
        (mid, rank) for mid in sorted(latest_readings) for rank in range(1, 6)
    ]
    within_tolerance = []
    for start in range(0, len(result), 5):
        mids, _, neighbour_line_nos, remaining_hours, distances = zip(
            *result[start : start + 5]
        )
        exact_distances = np.linalg.norm(
            (values - latest_readings[mids[0]])[:, nonconstant_mask] / stddevs, axis=1
        )
        indices = np.searchsorted(line_nos, neighbour_line_nos)
        assert (
            len(set(neighbour_line_nos)) == 5
            and list(distances) == sorted(distances)
            and list(remaining_hours) == list(hours[indices])
        )
        np.testing.assert_allclose(distances, exact_distances[indices], atol=1e-9)
        within_tolerance += list(
            np.array(distances) <= 1.15 * np.sort(exact_distances)[:5]
        )
    assert np.mean(within_tolerance) >= 0.9


def test_tiling_dense_cells_preserves_neighbours(spark, awkward):
    machines_df = neighbours.get_latest_complete_readings(
        decode_machine_readings(inputs.sensor_messages(spark, awkward))
    )
    lines_df = inputs.load_complete_lines(spark, awkward)
    assert_tables_equal(
        neighbours.find_similar_lines(machines_df, lines_df, tile=(7, 5)),
        neighbours.find_similar_lines(machines_df, lines_df),
    )


def test_neighbours_are_independent_of_other_machines(spark, sample_data):
    machines_df = neighbours.get_latest_complete_readings(
        decode_machine_readings(inputs.sensor_messages(spark, sample_data))
    )
    lines_df = inputs.load_complete_lines(spark, sample_data)
    subset_filter = "pmod(hash(mid), 4) = 0"
    assert_tables_equal(
        neighbours.find_similar_lines(machines_df.filter(subset_filter), lines_df),
        neighbours.find_similar_lines(machines_df, lines_df).filter(subset_filter),
    )


def test_short_log_returns_all_lines_as_neighbours(spark, awkward):
    machines_df = neighbours.get_latest_complete_readings(
        decode_machine_readings(inputs.sensor_messages(spark, awkward))
    )
    lines_df = clean_lines(
        make_raw_log_df(
            spark, [make_log_line(line_no, None, 9) for line_no in (8, 3, 5)]
        )
    )
    neighbours_df = neighbours.find_similar_lines(
        machines_df.filter("mid = 'busy'"), lines_df
    )
    assert collect_sorted_rows(
        neighbours_df, "neighbour_rank", "line_no", "distance"
    ) == [(1, 3, 0), (2, 5, 0), (3, 8, 0)]
    assert neighbours.find_similar_lines(
        machines_df.filter("mid = 'nobody'"), lines_df
    ).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        sensors.approx_sensor_quantiles,
        sensors.sensor_principal_components,
        sensors.operating_mode_clusters,
        sensors.similar_history_lines,
        messages.approx_active_machines,
        messages.approx_arrival_delay,
    ],
)
def test_empty_input_returns_no_rows(spark, no_data, query):
    assert query(spark, no_data).isEmpty()
