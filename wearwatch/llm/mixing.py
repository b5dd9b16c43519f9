"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only DataFrame functions.

1. Allocate a word budget across sources by weight. Cap each source at `max_copies` times its size and
   redistribute the excess to the others.
2. Give every document a guaranteed number of copies: the integer part of its source's target-to-size ratio.
3. Convert the remaining target into unequal inclusion probabilities. Documents with probability 1 are
   always included, and the sum of the other probabilities determines the sample size.
4. Rank documents by random odds divided by inclusion odds and fill the sample with the lowest ranks.
   The cutoff is located with a histogram to avoid sorting an entire source.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wearwatch.llm import frames
from wearwatch.operators import ordered

_SIZE_BUCKETS_PER_DOUBLING = 8
_ROUNDING_TOLERANCE = 1e-9
_RANKING_KEYS = ("stratum", "draw")


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight, falling back to `default` for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(F.lit(name)), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources in code-point order, with the null source last."""
    return F.get(
        F.array(*map(F.lit, weights)),
        ((F.col("source_number") - 1) % len(weights)).cast("int"),
    )


@dataclass(frozen=True)
class SourceMixer:
    """Determines how many times each document appears in a data mix.

    `weight` is an expression over `source`, `source_size` and `source_number`; sources without a positive
    weight are excluded. `budget` is the output size as a fraction of the total word count. Inclusion
    probabilities are proportional to size ** `length_bias`, with sizes rounded to eight buckets per doubling.
    The word count of a fixed-size sample varies, so each source tries `draws` independent rankings and uses
    the one closest to its target. If a source is so small that every draw misses the target by more than
    `tolerance`, its cutoff may be based on word count instead of document count.

    Null is treated as a separate source. Null and empty texts have size 0 and get only the guaranteed copies.
    Random numbers are derived from `doc_id`, `text` and `seed`, so results are deterministic and null or
    duplicate ids are safe. Rows with the same id and text are numbered and sampled individually, regardless
    of how many there are. Empty input produces empty output.
    """

    weight: Column
    budget: float = 1.0
    max_copies: int = 3
    length_bias: float = 0.5
    draws: int = 16
    tolerance: float = 0.02
    seed: int = 0

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `source`, `size`, `source_size`, source `target`, `inclusion` and `copies`."""
        doc_sizes = frames.materialize_to_storage(
            docs.select("doc_id", *_source_and_size_columns())
        )
        duplicate_keys = _find_duplicate_tie_keys(doc_sizes)
        if not duplicate_keys.isEmpty():
            doc_sizes = frames.materialize_to_storage(
                _break_ties(doc_sizes, duplicate_keys)
            )
        columns = (
            "doc_id",
            "stratum.source",
            "size",
            "source_size",
            "target",
            "inclusion",
            "copies",
        )
        return self._with_copies(doc_sizes, doc_sizes).select(*columns)

    def mix(self, docs: DataFrame) -> DataFrame:
        """Repeat each row by its allocated number of copies, preserving all columns."""
        doc_sizes = frames.materialize_to_storage(
            docs.select(*_source_and_size_columns())
        )
        df = docs.select(F.struct("*").alias("row"), *_source_and_size_columns())
        duplicate_keys = _find_duplicate_tie_keys(doc_sizes)
        if not duplicate_keys.isEmpty():
            df = _break_ties(df, duplicate_keys)
            doc_sizes = frames.materialize_to_storage(
                _break_ties(doc_sizes, duplicate_keys)
            )
        allocated = self._with_copies(df, doc_sizes)
        return allocated.select(
            F.inline(F.array_repeat("row", F.col("copies").cast("int")))
        )

    def _with_copies(self, df: DataFrame, doc_sizes: DataFrame) -> DataFrame:
        buckets = doc_sizes.groupBy("stratum", _size_bucket().alias("grade"))
        buckets = frames.materialize_to_storage(
            buckets.agg(F.count("*").alias("docs"), F.sum("size").alias("words"))
        )
        design = frames.broadcast_if_small(
            self._design(buckets, self._targets(buckets))
        )

        def join_design(docs: DataFrame) -> DataFrame:
            return docs.withColumn("grade", _size_bucket()).join(
                design, ["stratum", "grade"], "left"
            )

        cutoffs = frames.broadcast_if_small(
            self._cutoffs(join_design(doc_sizes).filter(_is_uncertain()))
        )
        is_sampled = F.when(_is_uncertain(), self._rank() <= F.col("cutoff")).otherwise(
            F.col("inclusion") >= 1
        )
        copies = F.col("whole_copies") + F.when(is_sampled, 1).otherwise(0)
        return (
            join_design(df)
            .join(cutoffs, "stratum", "left")
            .withColumn("copies", copies)
        )

    def _targets(self, buckets: DataFrame) -> DataFrame:
        """Compute each source's `target` by water-filling: its weight times a common scale factor, up to its cap.

        Sources reach their caps in order of size-to-weight ratio. Assuming that the first k are capped
        underestimates the scale factor unless k is correct, so the true factor is the maximum over all k.
        """
        sizes = buckets.groupBy("stratum").agg(F.sum("words").alias("source_size"))
        with_sort_keys = sizes.select(
            "*", "stratum.source", F.col("stratum.source").isNull().alias("is_unnamed")
        )
        weight = F.greatest(self.weight.cast("double"), F.lit(0.0))
        cap = self.max_copies * F.col("source_size")
        sources = ordered.with_row_number(
            with_sort_keys, ["is_unnamed", "source"], "source_number"
        ).select(
            *("stratum", "source_size", "source_number"),
            weight.alias("weight"),
            F.try_divide(cap, weight).alias("full_at"),
        )
        by_saturation = ordered.OrderedRows.of(
            sources, [], ["full_at", "source_number"]
        )
        total_words, total_weight = by_saturation.rows.agg(
            F.sum("source_size"), F.sum("weight")
        ).first()
        has_weight = F.col("weight") > 0
        prefix_sums = by_saturation.look_back(
            capped=ordered.total(F.when(has_weight, cap)),
            spent=ordered.total(F.col("weight")),
        )
        candidate_scale = F.try_divide(
            self.budget * (total_words or 0) - F.col("capped"),
            (total_weight or 0.0) - F.col("spent"),
        )
        scale = (
            prefix_sums.rows.filter(has_weight).agg(F.max(candidate_scale)).first()[0]
            or 0.0
        )
        return by_saturation.rows.select(
            "stratum",
            "source_size",
            F.least(cap, scale * F.col("weight")).alias("target"),
        )

    def _design(self, buckets: DataFrame, targets: DataFrame) -> DataFrame:
        """Build the sampling design: guaranteed copies and inclusion probability per source and size bucket.

        A source has at most a few hundred buckets. Its probabilities share a scale factor, computed as in
        `_targets`, that makes the expected word count match the remaining target.
        """
        ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        design = buckets.join(targets, "stratum").withColumns(
            {
                "whole_copies": F.floor(ratio + _ROUNDING_TOLERANCE),
                "priority": F.pow(
                    2.0,
                    F.col("grade") * (self.length_bias / _SIZE_BUCKETS_PER_DOUBLING),
                ),
            }
        )
        source_window = Window.partitionBy("stratum")
        priority_window = source_window.orderBy(F.desc("priority"), "grade")
        remaining_words = (
            F.col("target")
            - F.col("whole_copies") * F.col("source_size")
            - _exclusive_running_sum("words", priority_window)
        )
        uncapped_mass = F.sum(F.col("priority") * F.col("words")).over(
            priority_window.rowsBetween(0, Window.unboundedFollowing)
        )
        scale = F.greatest(F.max("level").over(source_window), F.lit(0.0))
        inclusion = F.when(
            F.col("words") > 0, F.least(scale * F.col("priority"), F.lit(1.0))
        ).otherwise(0.0)
        design = design.withColumn(
            "level", F.try_divide(remaining_words, uncapped_mass)
        ).withColumn("inclusion", inclusion)

        def expected_total(column: str) -> Column:
            return F.sum(
                F.when(_is_uncertain(), F.col("inclusion") * F.col(column))
            ).over(source_window)

        return design.select(
            *("stratum", "grade", "source_size", "target", "whole_copies", "inclusion"),
            F.round(expected_total("docs")).cast("long").alias("sample_size"),
            expected_total("words").alias("sample_words"),
            F.ceil(F.sqrt(F.sum("docs").over(source_window))).alias("bins"),
        )

    def _rank(self) -> Column:
        random_value = frames.uniform("ticket", F.lit(self.seed), "draw")
        return F.try_divide(_odds(random_value), _odds(F.col("inclusion")))

    def _cutoffs(self, candidates: DataFrame) -> DataFrame:
        """Return each source's best `draw` and the rank of the last document in its sample.

        Ranks for a source of n documents are split into sqrt(n) bins; only the bin containing the cutoff is sorted.
        """
        draws = candidates.withColumn(
            "draw", F.explode(F.sequence(F.lit(1), F.lit(self.draws)))
        )
        ranked = draws.withColumn("rank", self._rank())
        binned = ranked.withColumn(
            "bin", F.floor(F.col("bins") * (1 - 1 / (1 + F.col("rank"))))
        )
        initial_state = {
            "by_words": F.explode(F.lit([False, True])),
            "docs_before": F.lit(0),
            "words_before": F.lit(0),
        }
        cutoff_bins = _find_sample_cutoffs(
            _count_docs_and_words(binned, "bin").withColumns(initial_state), "bin"
        )
        cutoff_bin_docs = binned.join(
            frames.broadcast_if_small(
                cutoff_bins.select(*_RANKING_KEYS, "bin", *initial_state)
            ),
            [*_RANKING_KEYS, "bin"],
        )
        cutoff_ranks = _find_sample_cutoffs(
            _count_docs_and_words(cutoff_bin_docs, "rank", *initial_state), "rank"
        )

        error = F.abs(F.col("words_before") + F.col("words") - F.col("sample_words"))
        sort_key = F.struct(
            F.greatest(error, self.tolerance * F.col("target")),
            "by_words",
            error,
            "draw",
            "rank",
        )
        eligible = cutoff_ranks.filter(
            ~F.col("by_words") | (error < F.col("sample_words"))
        )
        best = eligible.groupBy("stratum").agg(F.min(sort_key).alias("best"))
        return best.select("stratum", "best.draw", F.col("best.rank").alias("cutoff"))


def _source_and_size_columns() -> list[Column]:
    """Return the stratum, word count and sampling hash columns. The struct makes source joins null-safe."""
    return [
        F.struct("source").alias("stratum"),
        word_count("text").alias("size"),
        F.xxhash64("doc_id", "text").alias("ticket"),
    ]


def _with_tie_key(df: DataFrame) -> DataFrame:
    """Add a `likeness` key shared by rows that would tie in every ranking."""
    return df.withColumn("likeness", F.xxhash64("stratum", "size", "ticket"))


def _find_duplicate_tie_keys(doc_sizes: DataFrame) -> DataFrame:
    """Return duplicate `likeness` keys. Rows without words are never ranked, so their ties are ignored."""
    key_counts = (
        _with_tie_key(doc_sizes.filter(F.col("size") > 0)).groupBy("likeness").count()
    )
    return frames.broadcast_if_small(
        key_counts.filter(F.col("count") > 1).select("likeness")
    )


def _break_ties(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Give duplicate rows distinct `ticket` hashes. Rows are numbered in chunks to avoid skew from hot keys."""
    df = _with_tie_key(df)
    sort_columns = {
        "variant": F.xxhash64(F.to_json(F.struct(*df.columns))),
        "serial": F.monotonically_increasing_id(),
    }
    duplicates = ordered.OrderedRows.of(
        df.join(duplicate_keys, "likeness", "semi").withColumns(sort_columns),
        ["likeness"],
        [*sort_columns],
    )
    numbered = duplicates.look_back(earlier=ordered.row_count()).rows
    rehashed = numbered.withColumn("ticket", F.xxhash64("ticket", "earlier")).select(
        *df.columns
    )
    return (
        df.join(duplicate_keys, "likeness", "anti")
        .unionByName(rehashed)
        .drop("likeness")
    )


def _size_bucket() -> Column:
    return F.coalesce(
        F.round(_SIZE_BUCKETS_PER_DOUBLING * F.log2("size")).cast("int"), F.lit(-1)
    )


def _is_uncertain() -> Column:
    return (F.col("inclusion") > 0) & (F.col("inclusion") < 1)


def _odds(probability: Column) -> Column:
    return F.try_divide(probability, 1 - probability)


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _count_docs_and_words(ranked: DataFrame, *group_columns: str) -> DataFrame:
    grouped = ranked.groupBy(
        *_RANKING_KEYS, "target", "sample_size", "sample_words", *group_columns
    )
    return grouped.agg(F.count("*").alias("docs"), F.sum("size").alias("words"))


def _find_sample_cutoffs(counts: DataFrame, order_column: str) -> DataFrame:
    """Return the row where each ranking's running total reaches `sample_size`, or `sample_words` if `by_words`."""
    window = Window.partitionBy(*_RANKING_KEYS, "by_words").orderBy(order_column)
    running_totals = counts.withColumns(
        {
            f"{column}_before": F.col(f"{column}_before")
            + _exclusive_running_sum(column, window)
            for column in ("docs", "words")
        }
    )

    def reaches_target(column: str, target_column: str) -> Column:
        return (F.ceil(target_column) - F.col(f"{column}_before")).between(
            1, F.col(column)
        )

    is_size_cutoff = reaches_target("docs", "sample_size")
    is_word_cutoff = reaches_target("words", "sample_words")
    return running_totals.filter(
        F.when(F.col("by_words"), is_word_cutoff).otherwise(is_size_cutoff)
    )
