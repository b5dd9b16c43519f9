"""Process requests to replay line ranges from the stored log under a given machine ID."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.operators.ordered import OrderedRows, last_non_null, total
from wearwatch.operators.rows import explode_range, task_count
from wearwatch.sources.scratch import materialize

# Line numbers are joined in blocks of 2^8. Each task handles about REQUESTS_PER_SHARD requests per block.
_BLOCK_BITS = 8
REQUESTS_PER_SHARD = 256

_RANGE_OPENS, _CONTENT, _RANGE_CLOSES = range(3)


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return distinct invalid requests with the rejection reason in `problem`. Stop requests are always valid."""
    return (
        requests.withColumn("problem", _rejection_reason())
        .filter(F.col("problem").isNotNull())
        .distinct()
    )


def join_requested_lines(
    lines: DataFrame, requests: DataFrame, requests_per_shard: int = REQUESTS_PER_SHARD
) -> DataFrame:
    """Return one row per valid start request and line in its range, with `request_id`, `mid` and `seq_id`.

    Both sides can be large, so the range join is implemented as an equi-join on blocks of line numbers.
    Requests are exploded only to non-empty blocks, however far their ranges extend beyond the data.
    Hot blocks are salted by replicating their lines across several shards.
    """
    ranges = _valid_ranges(requests)
    events = materialize(_sweep_ranges(lines, ranges))
    event_type = F.col("kind")
    num_shards = F.ceil(F.col("open_ranges") / requests_per_shard)
    blocks = events.filter((event_type == _CONTENT) & (num_shards > 0)).select(
        "block", "slot", num_shards.alias("shards")
    )
    slot_ranges = (
        events.filter(event_type != _CONTENT)
        .groupBy(*ranges.columns)
        .agg(F.min("slot").alias("first_slot"), (F.max("slot") - 1).alias("last_slot"))
    )
    salted_requests = (
        explode_range(slot_ranges, "slot", F.col("first_slot"), F.col("last_slot"))
        .join(blocks, "slot")
        .select(
            *ranges.columns,
            "block",
            F.pmod(F.xxhash64("request_id"), "shards").alias("shard"),
        )
    )
    # Force a sort-merge join: Spark underestimates one column of a wide log and would broadcast millions of line numbers.
    replicated_lines = (
        lines.withColumn("block", _block_id("line_no"))
        .join(blocks.hint("merge"), "block")
        .select(
            *lines.columns,
            "block",
            F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        )
    )
    # Repartition explicitly: a broadcast join would leave all of a block's shards in one task.
    join_keys = ["block", "shard"]
    num_partitions = task_count(lines)
    joined = replicated_lines.repartition(num_partitions, *join_keys).join(
        salted_requests.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    in_range = joined.filter(
        F.col("line_no").between(F.col("start_line"), F.col("end_line"))
    )
    return in_range.select("request_id", "mid", *lines.columns).withColumnRenamed(
        "line_no", "seq_id"
    )


def request_outcomes(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarise each distinct request's lines sent and `outcome`: 'sent', 'no_lines', 'stop' or a rejection reason."""
    range_stats = _summarise_ranges(lines, _valid_ranges(requests))
    outcome = (
        F.when(F.col("cmd") == "stop", "stop")
        .when(F.isnull("lines_sent"), "no_lines")
        .otherwise("sent")
    )
    requests_with_stats = requests.distinct().join(range_stats, "request_id", "left")
    return requests_with_stats.select(
        "request_id",
        "motor_id",
        F.coalesce(_rejection_reason(), outcome).alias("outcome"),
        F.zeroifnull("lines_sent").alias("lines_sent"),
        "first_line",
        "last_line",
    )


def _valid_ranges(requests: DataFrame) -> DataFrame:
    valid = requests.filter((F.col("cmd") == "start") & _rejection_reason().isNull())
    return valid.select(
        "request_id", F.col("motor_id").alias("mid"), "start_line", "end_line"
    ).distinct()


def _summarise_ranges(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute the line count and the first and last line of each non-empty range, without a range join.

    Lines and range bounds are sorted together, so each count is the difference of two running counts.
    """
    is_line = F.col("kind") == _CONTENT
    events = _interleave_range_bounds(
        lines.select(F.col("line_no").alias("at")), ranges, F.col
    ).look_back(
        passed=total(is_line.cast("int")),
        last_line=last_non_null(F.when(is_line, F.col("at"))),
    )
    events = materialize(
        events.rows.select("request_id", "kind", "at", "passed", "last_line")
    )
    range_stats = (
        events.filter(~is_line)
        .groupBy("request_id")
        .agg(
            F.min("passed").alias("passed"),
            (F.max("passed") - F.min("passed")).alias("lines_sent"),
            F.max("last_line").alias("last_line"),
        )
    )
    next_lines = events.filter(is_line).select(
        "passed", F.col("at").alias("first_line")
    )
    return range_stats.filter(F.col("lines_sent") > 0).join(next_lines, "passed")


def _interleave_range_bounds(
    points: DataFrame, ranges: DataFrame, to_position: Callable[[str], Column]
) -> OrderedRows:
    """Order points and range bounds by position (`at`). On ties, range starts sort first and range ends last."""
    bounds = ranges.withColumn(
        "kind", F.explode(F.lit([_RANGE_OPENS, _RANGE_CLOSES]))
    ).withColumn(
        "at",
        F.when(F.col("kind") == _RANGE_OPENS, to_position("start_line")).otherwise(
            to_position("end_line")
        ),
    )
    events = bounds.unionByName(
        points.withColumn("kind", F.lit(_CONTENT)), allowMissingColumns=True
    )
    return OrderedRows.of(events, [], ["at", "kind", "request_id"])


def _sweep_ranges(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Run a sweep line over blocks and range bounds, counting preceding blocks (`slot`) and open ranges."""
    events = _interleave_range_bounds(
        lines.select(_block_id("line_no").alias("at")).distinct(), ranges, _block_id
    )
    event_type = F.col("kind")
    delta = F.when(event_type == _RANGE_OPENS, 1).when(event_type == _RANGE_CLOSES, -1)
    with_counts = events.look_back(
        slot=total((event_type == _CONTENT).cast("int")), open_ranges=total(delta)
    )
    return with_counts.rows.withColumnRenamed("at", "block")


def _block_id(line_no: str) -> Column:
    return F.shiftright(line_no, _BLOCK_BITS)


def _rejection_reason() -> Column:
    command = F.col("cmd")
    start = F.col("start_line")
    end = F.col("end_line")
    return (
        F.when(command == "stop", F.lit(None))
        .when(~command.eqNullSafe("start"), "unknown_command")
        .when(F.coalesce("motor_id", F.lit("")) == "", "no_machine")
        .when(start.isNull() | end.isNull(), "no_range")
        .when(start > end, "backward_range")
    )
