"""Command-line interface with one subcommand per job. Flags are derived from each command's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wearwatch.jobs import history, messages, training
from wearwatch.jobs.archive import PredictionArchive
from wearwatch.jobs.rehearsal import simulate_backfill
from wearwatch.jobs.repair import repair_missing_predictions
from wearwatch.jobs.rigs import train_rigs
from wearwatch.models.anomalies import HealthyPattern
from wearwatch.models.pipelines import TrainedForests
from wearwatch.models.scoring import Models, LatestModels
from wearwatch.models.store import ModelStore
from wearwatch.operators.fleet import get_queue_page
from wearwatch.operators.history import (
    clean_lines,
    filter_complete_lines,
    parse_raw_log,
)
from wearwatch.operators.messages import decode_predictions
from wearwatch.operators.profile import sensor_statistics
from wearwatch.plans.catalog import QUERIES
from wearwatch.session import build_session
from wearwatch.sources.tables import read_table
from wearwatch.sources.topics import open_topic
from wearwatch.streaming import (
    alerts,
    latency,
    monitor,
    repeats,
    scorer,
    sessions,
    windows,
)
from wearwatch.streaming.running import CATCH_UP, LIVE, Trigger, await_queries
from wearwatch.streaming.service import FleetService

_MAX_DISPLAY_ROWS = 100
_TOPIC_HELP = (
    "kafka://host:port/topic or a Parquet path; ?option=value is passed to Spark"
)

_VIEWS = {
    "summary": lambda spark, output: monitor.FleetTables(spark, output).summary(),
    "distribution": lambda spark, output: monitor.FleetTables(
        spark, output
    ).distribution(),
    "trends": lambda spark, output: monitor.FleetTables(spark, output).trends(),
    "totals": monitor.read_ingest_totals,
    "versioned-predictions": scorer.read_versioned_predictions,
    "audit": scorer.read_audit,
    "out-of-range": scorer.read_out_of_range,
    "unusual": scorer.read_anomalies,
    "archive": lambda spark, output: PredictionArchive(spark, output).overview(),
    "alerts": alerts.read_alerts,
    "sensor-hours": windows.read_sensor_hours,
    "sliding-health": windows.read_sliding_health,
    "sessions": sessions.read_sessions,
    "distinct-readings": repeats.read_distinct_readings,
    "latency": latency.read_latencies,
}


def _trigger(text: str) -> Trigger:
    return CATCH_UP if text == "catch-up" else {"processingTime": text}


_FLAGS = {
    "exports": {"help": "folder of the rig's CSV exports"},
    "log": {"help": "the raw log: a Parquet table, or the output folder of `ingest`"},
    "requests": {"help": "Parquet table of replay requests"},
    "sensors": {"help": f"the sensor topic: {_TOPIC_HELP}"},
    "predictions": {"help": f"the prediction topic: {_TOPIC_HELP}"},
    "store": {"help": "folder of the model store"},
    "models": {
        "nargs": "+",
        "help": "a model store, or two saved MLlib pipelines: remaining life, then failure",
    },
    "pattern": {"help": "folder of the saved healthy pattern"},
    "load": {
        "type": int,
        "help": "the load's number, counting up; repeating the last one changes nothing",
    },
    "output": {"help": "the job's output folder"},
    "checkpoint": {
        "help": "folder in which the stream records its progress; keep it with the output"
    },
    "trigger": {
        "type": _trigger,
        "help": "batch interval (default '5 seconds'), or 'catch-up' to stop when done",
    },
    "start": {
        "help": "where a new stream starts: latest (default on Kafka) or earliest (default on files)"
    },
    "files": {"type": int, "help": "number of CSV files; by default one per task"},
    "data": {"help": "folder with the tables, each as <name>.parquet"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "view": {"choices": list(_VIEWS)},
    "sort_by": {"help": "column to sort the queue by"},
    "descending": {"action": "store_true"},
    "page": {"type": int, "help": "page of 25 machines, from 1"},
}

_COMMANDS: dict[str, Callable] = {}


def _command(run: Callable) -> Callable:
    _COMMANDS[run.__name__.strip("_").replace("_", "-")] = run
    return run


@_command
def _ingest(spark, exports, output):
    """Stage a directory of CSV exports as the raw log, rejecting files with the wrong column count."""
    history.ingest_exports(spark, exports, output)


@_command
def _prepare(spark, log, output, files=None):
    """Export the cleaned log as CSV, with machine runs and failure labels."""
    history.export_prepared(history.read_log(spark, log), output, files)


@_command
def _store_prepared(spark, log, output):
    """Store the prepared log as a table that exports can be appended to."""
    history.store_prepared(history.read_log(spark, log), output)


@_command
def _append(spark, exports, output):
    """Merge new readings from CSV exports into the stored prepared log."""
    return history.summarise_additions_by_run(
        history.append_exports(spark, exports, output)
    )


@_command
def _train(spark, log, store):
    """Train and evaluate all four models, and publish the two random forests."""
    return training.train_and_publish(history.read_log(spark, log), store)


@_command
def _train_rigs(spark, exports, output):
    """Prepare CSV logs with any number of sensors, then train and save both random forests per sensor count."""
    train_rigs(spark, exports, output)


@_command
def _learn_healthy(spark, log, pattern):
    """Fit and save a baseline of sensor correlations on healthy machines."""
    HealthyPattern.fit(
        filter_complete_lines(clean_lines(history.read_log(spark, log)))
    ).save(spark, pattern)


@_command
def _tune(spark, log, output):
    """Tune the size of the remaining-life random forest on held-out runs, and save the best model."""
    return training.tune_forest(history.read_log(spark, log), output)


@_command
def _retrain(spark, log, store):
    """Retrain the remaining-life random forest and promote it if it outperforms the current model."""
    return training.retrain_and_promote(
        history.read_log(spark, log), ModelStore(spark, store)
    )


@_command
def _decode(spark, sensors, output):
    """Store a topic's readings as a typed table, and quarantine invalid messages."""
    messages.store_readings(open_topic(sensors).read(spark), output)


@_command
def _score(spark, sensors, models, output):
    """Score all readings in a topic and store the predictions."""
    messages.store_scores(open_topic(sensors).read(spark), _load(spark, models), output)


@_command
def _load_fleet(spark, predictions, output):
    """Upsert predictions into a table holding the latest reading per machine."""
    messages.upsert_latest_predictions(open_topic(predictions).read(spark), output)


@_command
def _archive(spark, predictions, output, load):
    """Archive a batch of predictions, compacting older data into one row per machine and day."""
    PredictionArchive(spark, output).add(
        decode_predictions(open_topic(predictions).read(spark)), load
    )


@_command
def _repair(spark, sensors, models, output):
    """Score readings missing from a monitor's prediction history, and update its tables."""
    repair_missing_predictions(
        monitor.FleetTables(spark, output),
        open_topic(sensors).read(spark),
        _load(spark, models),
    )


@_command
def _backfill(spark, log, requests, sensors, output):
    """Publish the requested log ranges as sensor messages, and write rejected requests to the output."""
    messages.backfill(
        history.read_log(spark, log),
        read_table(spark, requests),
        open_topic(sensors),
        output,
    )


@_command
def _rehearse(spark, log, requests, models):
    """Dry-run a backfill and show the resulting maintenance queue, without publishing anything."""
    queue = simulate_backfill(
        history.read_log(spark, log), read_table(spark, requests), _load(spark, models)
    )
    return queue.orderBy("queue_rank")


@_command
def _live(
    spark, sensors, predictions, models, output, checkpoint, trigger=LIVE, start=None
):
    """Run the audit, scorer and monitor streams together."""
    service = FleetService(
        [open_topic(sensors)], open_topic(predictions), output, checkpoint
    )
    (service.starting_at(start, spark) if start else service).run(
        spark, _load(spark, models), trigger
    )


@_command
def _scorer(spark, sensors, predictions, models, checkpoint, trigger=LIVE, start=None):
    """Publish a prediction message for every reading."""
    source = _read_topic_stream(spark, sensors, start, checkpoint)
    await_queries(
        scorer.start_scorer(
            source, _load(spark, models), open_topic(predictions), checkpoint, trigger
        )
    )


@_command
def _versioned_scorer(
    spark,
    sensors,
    store,
    output,
    checkpoint,
    predictions=None,
    trigger=LIVE,
    start=None,
):
    """Store, and optionally publish, a prediction for every reading, loading new model versions as they appear."""
    source = _read_topic_stream(spark, sensors, start, checkpoint)
    topic = predictions and open_topic(predictions)
    await_queries(
        scorer.start_versioned_scorer(
            source, ModelStore(spark, store), output, checkpoint, trigger, topic
        )
    )


@_command
def _scoring_monitor(
    spark, sensors, models, output, checkpoint, trigger=LIVE, start=None
):
    """Score the sensor stream and update the fleet table directly."""
    source = _read_topic_stream(spark, sensors, start, checkpoint)
    await_queries(
        monitor.start_scoring_monitor(
            source, _load(spark, models), output, checkpoint, trigger
        )
    )


@_command
def _monitor(spark, predictions, output, checkpoint, trigger=LIVE, start=None):
    """Keep the fleet table and the prediction history up to date."""
    source = _read_topic_stream(spark, predictions, start, checkpoint)
    await_queries(monitor.start_monitor(source, output, checkpoint, trigger))


@_command
def _audit(spark, sensors, output, checkpoint, trigger=LIVE, start=None):
    """Write an audit log of machine IDs, sequence numbers, topic positions and arrival times."""
    source = _read_topic_stream(spark, sensors, start, checkpoint)
    await_queries(scorer.start_audit(source, output, checkpoint, trigger))


@_command
def _out_of_range(spark, sensors, log, output, checkpoint, trigger=LIVE, start=None):
    """Flag live sensor values outside the range observed in the log."""
    baseline = sensor_statistics(parse_raw_log(history.read_log(spark, log)))
    source = _read_topic_stream(spark, sensors, start, checkpoint)
    await_queries(
        scorer.start_range_check(source, baseline, output, checkpoint, trigger)
    )


@_command
def _unusual(spark, sensors, pattern, output, checkpoint, trigger=LIVE, start=None):
    """Flag live readings that are anomalous relative to the healthy baseline."""
    source = _read_topic_stream(spark, sensors, start, checkpoint)
    await_queries(
        scorer.start_anomaly_check(
            source, HealthyPattern.load(spark, pattern), output, checkpoint, trigger
        )
    )


@_command
def _totals(spark, predictions, output, checkpoint, trigger=LIVE, start=None):
    """Count received, accepted and rejected prediction messages."""
    source = _read_topic_stream(spark, predictions, start, checkpoint)
    await_queries(monitor.start_ingest_totals(source, output, checkpoint, trigger))


@_command
def _alerts(spark, predictions, output, checkpoint, trigger=LIVE, start=None):
    """Raise an alert whenever a machine becomes critical."""
    source = _read_topic_stream(spark, predictions, start, checkpoint)
    await_queries(alerts.start_alerts(source, output, checkpoint, trigger))


@_command
def _sensor_hours(spark, sensors, output, checkpoint, trigger=LIVE, start=None):
    """Aggregate readings by machine, hour and sensor."""
    source = _read_topic_stream(spark, sensors, start, checkpoint)
    await_queries(*windows.start_sensor_hours(source, output, checkpoint, trigger))


@_command
def _sliding_health(spark, predictions, output, checkpoint, trigger=LIVE, start=None):
    """Track reporting and critical machines over a one-hour sliding window."""
    source = _read_topic_stream(spark, predictions, start, checkpoint)
    await_queries(windows.start_sliding_health(source, output, checkpoint, trigger))


@_command
def _sessions(spark, sensors, output, checkpoint, trigger=LIVE, start=None):
    """Group each machine's readings into sessions separated by inactivity gaps."""
    source = _read_topic_stream(spark, sensors, start, checkpoint)
    await_queries(sessions.start_sessions(source, output, checkpoint, trigger))


@_command
def _distinct_readings(spark, sensors, output, checkpoint, trigger=LIVE, start=None):
    """Deduplicate the stream of readings."""
    source = _read_topic_stream(spark, sensors, start, checkpoint)
    await_queries(repeats.start_dropping_repeats(source, output, checkpoint, trigger))


@_command
def _latency(spark, sensors, predictions, output, checkpoint, trigger=LIVE, start=None):
    """Measure the latency between each reading and its prediction."""
    sources = (
        _read_topic_stream(spark, topic, start, checkpoint)
        for topic in (sensors, predictions)
    )
    await_queries(latency.start_latency(*sources, output, checkpoint, trigger))


@_command
def _show(spark, view, output):
    """Show the results stored in a streaming job's output directory."""
    return _VIEWS[view](spark, output)


@_command
def _queue(spark, output, sort_by="queue_rank", descending=False, page=1):
    """Show a page of the maintenance queue from a monitor's output directory."""
    return get_queue_page(
        monitor.FleetTables(spark, output).queue(), sort_by, descending, page
    ).orderBy("sort_pos")


@_command
def _run(spark, query, data):
    """Run a predefined query on a data directory."""
    return QUERIES[query](spark, data)


def _read_topic_stream(
    spark, address: str, start: str | None, checkpoint: str
) -> DataFrame:
    topic = open_topic(address)
    return (
        topic.starting_at(start, spark, checkpoint) if start else topic
    ).read_stream(spark)


def _load(spark, paths: list[str]) -> Models:
    if len(paths) > 2:
        raise SystemExit("--models takes one model store or two pipelines")
    return (
        LatestModels(ModelStore(spark, paths[0]))
        if len(paths) == 1
        else TrainedForests.from_paths(spark, *paths)
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "wearwatch", description="Predictive maintenance on Spark."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, handler in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            options = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subcommand.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **options,
                **_FLAGS[parameter.name],
            )
        subcommand.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet instead of printing",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, and print or save its result if it has one."""
    flags = vars(build_parser().parse_args(argv))
    command = flags.pop("command")
    save_path = flags.pop("save")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result = _COMMANDS[command](build_session(f"wearwatch {command}"), **flags)
    if result is not None and save_path:
        result.write.parquet(save_path)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
