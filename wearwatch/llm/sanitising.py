"""Information-theoretic sanitisation of personal data (after Sánchez and Batet, 2016).

Masking an identifier is not enough if another word allows re-identification. The disclosure risk of a term t for
a protected entity c is their pointwise mutual information (PMI) in the corpus, log p(c | t) / p(c). The entity's
information content is -log p(c) bits. A term that discloses at least 1 / `strictness` of that is generalised to a
safe term, or else redacted, throughout every document that mentions the entity. Other documents are unchanged.

A term co-occurs with an entity if both appear in the same text, at any distance. All counts and probabilities are
computed over distinct texts, since duplicates add no evidence for or against a disclosure.
"""

from __future__ import annotations

import re
import string
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wearwatch.llm import arrays, frames, identifiers, words
from wearwatch.llm.identifiers import Span

REDACTION_MARKER = "[REDACTED]"

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_PUNCTUATION = string.punctuation + "«»‘’‚“”„¡¿…–—"
_GENERALISABLE_NUMBER_PATTERN = re.compile(r"([0-9]{1,8})[0-9](x*)")
_BATCH_BYTES = 8 * 2**20

_SPANS_TYPE = "array<struct<kind: string, start: long, `end`: long>>"


@dataclass(frozen=True)
class Sanitiser:
    """Masks identifiers, `protected` phrases and the terms that would disclose them.

    A term is a word outside the masked spans, lowercased and stripped of surrounding punctuation. To be masked, it
    must co-occur with an entity in at least `min_support` distinct texts. `broader` maps terms to more general
    ones; numbers are generalised by masking their trailing digits.

    A null text has no spans and stays null. Ids do not affect the result, duplicate rows get identical results,
    and empty input produces no rows.
    """

    strictness: float = 1.05
    min_support: int = 2
    protected: Collection[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Return each input `row` as a struct, its `spans` (kind, start, end) sorted by start, and its `clean` text.

        Span kinds are those in `identifiers`, plus `entity` for protected phrases and `term` for risky terms.
        """
        annotated = frames.wrap_row_in_struct(
            docs, spans=_apply_per_document(self._mentions, _SPANS_TYPE, "text")
        )
        pii_docs = frames.materialize_to_storage(
            annotated.where(F.size("spans") > 0).withColumn(
                "key", F.xxhash64("row.text")
            )
        )
        risky_terms = (
            self._disclosures(docs, pii_docs)
            .groupBy("key")
            .agg(F.collect_set("term").alias("risky"))
        )

        rewritten = _apply_per_document(
            self._rewrite, f"spans {_SPANS_TYPE}, clean string", "row.text", "risky"
        ).alias("result")
        sanitised = (
            pii_docs.join(frames.broadcast_if_small(risky_terms), "key", "left")
            .select("row", rewritten)
            .select("row", "result.*")
        )
        return (
            annotated.where(F.size("spans") == 0)
            .withColumn("clean", F.col("row.text"))
            .unionByName(sanitised)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with its sanitised version, keeping all other columns."""
        return (
            self.sanitise(docs)
            .select(F.col("row").withField("text", F.col("clean")).alias("row"))
            .select("row.*")
        )

    def _disclosures(self, docs: DataFrame, pii_docs: DataFrame) -> DataFrame:
        """Pair each text's `key` with every `term` in it that meets the disclosure threshold for one of its entities."""
        texts, n_texts = _deduplicate_texts(docs)
        p_entity = F.col("with_entity") / max(n_texts, 1)
        # Above this document frequency, a term misses the threshold even if it occurs in every text with the entity.
        max_doc_freq = F.ceil(F.pow(p_entity, 1 / self.strictness) * n_texts)
        mentions = frames.materialize_to_storage(
            self._supported_mentions(pii_docs).withColumn("ceiling", max_doc_freq)
        )
        global_max_doc_freq = mentions.agg(F.max("ceiling")).first()[0] or 0

        partial_counts = texts.mapInArrow(
            self._count_terms, "term string, with_term long"
        )
        term_counts = partial_counts.groupBy("term").agg(
            F.sum("with_term").alias("with_term")
        )
        term_counts = frames.broadcast_if_small(
            term_counts.where(
                F.col("with_term").between(self.min_support, global_max_doc_freq)
            )
        )

        doc_freq_limits = frames.broadcast_if_small(
            mentions.groupBy("key").agg(F.max("ceiling").alias("ceiling"))
        )
        candidate_texts = frames.repartition_by_keys(
            pii_docs.select("key", "row.text").join(doc_freq_limits, "key").distinct(),
            "key",
        )
        text_terms = candidate_texts.select(
            "key",
            "ceiling",
            F.explode(_apply_per_document(self._terms, "array<string>", "text")).alias(
                "term"
            ),
        )
        is_rare_enough = F.col("with_term") <= F.col("ceiling")
        text_terms = (
            text_terms.join(term_counts, "term").where(is_rare_enough).drop("ceiling")
        )
        cooccurrences = frames.materialize_to_storage(
            text_terms.join(mentions, "key").where(is_rare_enough).drop("ceiling")
        )

        pair_counts = cooccurrences.groupBy(
            "entity", "with_entity", "term", "with_term"
        ).agg(F.count("*").alias("support"))
        pmi = F.log2(F.col("support") / F.col("with_term") / p_entity)
        threshold = F.log2(1 / p_entity) / self.strictness
        risky_pairs = pair_counts.where(
            (F.col("support") >= self.min_support) & (pmi > 0) & (pmi >= threshold)
        )
        return cooccurrences.join(
            frames.broadcast_if_small(risky_pairs.select("entity", "term")),
            ["entity", "term"],
            "semi",
        )

    def _supported_mentions(self, pii_docs: DataFrame) -> DataFrame:
        """Pair each text's `key` with every `entity` in it whose text count, `with_entity`, meets `min_support`.

        Entities that occur in exactly the same texts are disclosed by the same terms, so only one representative
        is kept. This avoids pairing every address with every name in, say, two editions of an address directory.
        """
        entity = F.explode(
            _apply_per_document(self._entities, "array<string>", "row.text")
        ).alias("entity")
        mentions = frames.materialize_to_storage(
            pii_docs.select("key", entity).distinct()
        )
        entity_counts = mentions.groupBy("entity").agg(
            F.count("*").alias("with_entity"), F.bit_xor("key").alias("texts")
        )
        entity_groups = entity_counts.where(
            F.col("with_entity") >= self.min_support
        ).groupBy("with_entity", "texts")
        return mentions.join(
            frames.broadcast_if_small(
                entity_groups.agg(F.min("entity").alias("entity")).drop("texts")
            ),
            "entity",
        )

    def _count_terms(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield per-batch document frequencies, counting texts that contain a term or a more specific form of it."""
        for batch in arrays.split_batches_by_size(batches, "text", _BATCH_BYTES):
            tokenized = words.TokenizedTexts.of(
                pa.array(
                    [self._outside(text.as_py() or "") for text in batch["text"]],
                    pa.string(),
                )
            )
            chains = pa.array(
                map(self._chain, tokenized.vocabulary.to_numpy(False)),
                pa.list_(pa.string()),
            )
            terms = chains.flatten().dictionary_encode()
            chain_offsets = chains.offsets.to_numpy()
            lengths = np.diff(chain_offsets)[tokenized.codes]
            codes = terms.indices.to_numpy()[
                arrays.concat_ranges(chain_offsets[tokenized.codes], lengths)
            ]
            row_term_keys = np.sort(
                np.repeat(arrays.offsets_to_row_indices(tokenized.offsets), lengths)
                << 32
                | codes
            )
            counts = np.bincount(
                row_term_keys[arrays.find_run_offsets(row_term_keys)[:-1]] & 0xFFFFFFFF,
                minlength=len(terms.dictionary),
            )
            yield pa.record_batch(
                [terms.dictionary, counts], ["term", "with_term"]
            ).filter(pc.greater(counts, 0))

    def _chain(self, word: str) -> list[str]:
        """Return the normalised word and its successive generalisations, or an empty list if it is all punctuation."""
        chain, term = [], word.strip(_PUNCTUATION).lower()
        while term and term not in chain:
            chain.append(term)
            number_match = term[
                0
            ].isdigit() and _GENERALISABLE_NUMBER_PATTERN.fullmatch(term)
            term = (
                self.broader.get(term)
                or number_match
                and f"{number_match[1]}x{number_match[2]}"
            )
        return chain

    @cached_property
    def _phrases(self) -> re.Pattern:
        longest_first = "|".join(
            map(re.escape, sorted(self.protected, key=len, reverse=True))
        )
        return re.compile(rf"(?<!\w)(?:{longest_first})(?!\w)", re.IGNORECASE)

    def _mentions(self, text: str | None) -> list[Span]:
        phrase_matches = self._phrases.finditer(text or "") if self.protected else ()
        return _sort_by_start(
            [
                *identifiers.find_identifiers(text or ""),
                *(Span("entity", *match.span()) for match in phrase_matches),
            ]
        )

    def _entities(self, text: str) -> list[str]:
        return sorted(
            {identifiers.get_entity_key(text, span) for span in self._mentions(text)}
        )

    def _outside(self, text: str) -> str:
        """Replace each mention in the text with a space."""
        return " ".join(
            text[start:end] for start, end in _iter_gaps(text, self._mentions(text))
        )

    def _terms(self, text: str) -> list[str]:
        return sorted(
            {
                term
                for word in set(_WORD_PATTERN.findall(self._outside(text)))
                for term in self._chain(word)
            }
        )

    def _rewrite(
        self, text: str, risky_terms: list[str] | None
    ) -> tuple[list[Span], str]:
        mentions = self._mentions(text)
        replacements = {span: f"[{span.kind.upper()}]" for span in mentions}
        if risky_terms:
            replacements.update(self._generalised(text, mentions, set(risky_terms)))
        spans = _sort_by_start(replacements)
        parts = []
        cursor = 0
        for span in spans:
            if span.start >= cursor:
                parts += text[cursor : span.start], replacements[span]
            cursor = max(cursor, span.end)
        return spans, "".join(parts) + text[cursor:]

    def _generalised(
        self, text: str, mentions: list[Span], risky_terms: set[str]
    ) -> Iterator[tuple[Span, str]]:
        """Yield the span of each word that implies a risky term, with its most specific safe replacement."""
        for gap in _iter_gaps(text, mentions):
            for word in _WORD_PATTERN.finditer(text, *gap):
                chain = self._chain(word[0])
                if not risky_terms.isdisjoint(chain):
                    safe_level = 1 + max(
                        level for level, term in enumerate(chain) if term in risky_terms
                    )
                    start = word.end() - len(word[0].lstrip(_PUNCTUATION))
                    yield Span(
                        "term", start, start + len(word[0].strip(_PUNCTUATION))
                    ), [*chain, REDACTION_MARKER][safe_level]


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. Duplicates are found by hash to avoid shuffling unique texts."""
    texts = docs.select("text", F.xxhash64("text").alias("key"))
    key_counts = frames.materialize_to_storage(texts.groupBy("key").count())
    duplicate_keys = frames.broadcast_if_small(
        key_counts.where(F.col("count") > 1).select("key")
    )
    deduplicated = texts.join(duplicate_keys, "key", "anti").unionByName(
        texts.join(duplicate_keys, "key", "semi").distinct()
    )
    return deduplicated.select("text"), key_counts.count()


def _sort_by_start(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: span.start)


def _iter_gaps(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Yield the uncovered (start, end) range before each span and after the last one. Ranges may be empty."""
    cursor = 0
    for span in spans:
        yield cursor, max(cursor, span.start)
        cursor = max(cursor, span.end)
    yield cursor, len(text)


def _apply_per_document(function, return_type: str, *columns: str) -> Column:
    """Apply a per-document function to the given columns as an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*batch: pa.Array) -> pa.Array:
        return pa.array(
            [function(*(value.as_py() for value in values)) for values in zip(*batch)],
            arrow_type,
        )

    # Marked nondeterministic only to stop Spark copying the UDF into filters, where it would run in a second worker.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(*columns)
