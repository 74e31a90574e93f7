"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its size, every document gets one guaranteed copy and the
remaining 0.4 is sampled. Each document gets an inclusion probability and is ranked by the ratio of
its random odds to its inclusion odds. Documents are selected in rank order up to a fixed sample
size, which avoids the variance in sample size of independent Bernoulli sampling.

Sizes are word counts. Window functions run over sources or over a source's distinct sizes, never
over all its documents, which are ranked in evenly sized range partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.batches import map_slices
from tillwise.llm.tables import doc_id, row_struct, sanitized_text
from tillwise.llm.words import WordSpans
from tillwise.operators.running_totals import running_totals
from tillwise.runtime.small_tables import lookup
from tillwise.runtime.staging import release, stage


def assign_source_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return sources.withColumn(
        "weight", lit(list(map(float, weights)))[position % len(weights)]
    )


@dataclass(frozen=True)
class ParetoMix:
    """Samples ``total_share`` times the corpus size, with at most ``max_copies`` of each document.

    Inclusion probabilities are proportional to ``size ** size_bias`` and capped at 1. The sample
    size is fixed in ``unit``: with words, a source misses its target by at most half a document;
    with documents, the number sampled is the sum of the probabilities.
    """

    total_share: float = 1.5
    max_copies: int = 2
    size_bias: float = 0.5
    unit: Literal["words", "documents"] = "words"
    seed: int = 42

    def plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``inclusion``
        (the probability of the sampled copy) and ``copies`` for each input row.

        ``weights`` has ``source`` and ``weight`` columns. Null is treated as a regular source, and
        sources without a positive weight are not sampled. Any allocation above a source's capacity
        is redistributed to the others by weight. Texts without words get zero copies. Rows with a
        null id are included, and rows with the same id, source and text share one sampling
        decision. The result depends on the seed and the rows, not on their order or partitioning.
        """
        row_numbers = explode(sequence(lit(1), "documents"))
        planned = self._copies(docs, weights).withColumn("row_no", row_numbers)
        return planned.select(
            "doc_id", "source", "size", "source_size", "target", "inclusion", "copies"
        )

    def mix(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Repeat each row of ``docs``, with all columns, by its copy count from :meth:`plan`."""
        copy_counts = (
            self._copies(docs, weights)
            .where(col("copies") > 0)
            .select("row_key", "copies")
        )
        rows = docs.select(row_struct(), _row_key()).join(copy_counts, "row_key")
        return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")

    def _copies(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        doc_sizes = stage(_compute_document_sizes(docs), "sizes")
        sampling_params = lookup(
            self._designs(doc_sizes, lookup(self._targets(doc_sizes, weights)))
        )

        uniform = (
            shiftrightunsigned(xxhash64("row_key", lit(self.seed)), 12) + 0.5
        ) / 2**52
        inclusion = col("inclusion")
        odds_ratio = try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion)
        ranked = doc_sizes.join(sampling_params, "source_key").withColumn(
            "inclusion", self._inclusion()
        )
        ranked = ranked.withColumn(
            "odds_ratio", coalesce(odds_ratio, lit(float("inf")))
        )
        cumulative = running_totals(
            ranked, [self.unit], ["odds_ratio", "row_key"], by=["source_key"]
        )
        release(doc_sizes)

        midpoint = (col(f"{self.unit}_below") + col(f"{self.unit}_through")) / 2
        copies = col("whole_copies") + (midpoint < col("sample_size")).cast("int")
        return cumulative.withColumn(
            "copies", when(col("size") > 0, copies).otherwise(0)
        )

    def _targets(self, doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's size, target and guaranteed number of copies per document."""
        source_sizes = doc_sizes.groupBy("source_key").agg(
            F.sum("words").alias("source_size")
        )
        source_weights = weights.groupBy(_source_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = source_sizes.join(source_weights, "source_key", "left").withColumns(
            {
                "weight": greatest(nanvl("weight", lit(0.0)), lit(0.0)),
                "capacity": col("source_size") * self.max_copies,
                "budget": F.sum("source_size").over(Window.partitionBy())
                * self.total_share,
            }
        )
        whole_copies = zeroifnull(floor(try_divide("share", "source_size")))
        return _allocate_budget(sources).select(
            "source_key",
            "source_size",
            col("share").alias("target"),
            whole_copies.alias("whole_copies"),
        )

    def _designs(self, doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
        """Compute each source's sample size and the ``rate`` that meets its target on average."""
        size_groups = doc_sizes.groupBy("source_key", "size").agg(
            F.sum("words").alias("words"), F.sum("documents").alias("documents")
        )
        size_groups = size_groups.join(targets, "source_key").withColumns(
            {
                "weight": col("words") * self._preference(),
                "capacity": col("words"),
                "budget": col("target") - col("whole_copies") * col("source_size"),
            }
        )
        sample_size = F.round(F.sum(self._inclusion() * col(self.unit)), 3).alias(
            "sample_size"
        )
        return (
            _allocate_budget(size_groups, "source_key")
            .groupBy(*targets.columns, "rate")
            .agg(sample_size)
        )

    def _preference(self) -> Column:
        return when(col("size") > 0, F.pow("size", self.size_bias)).otherwise(0.0)

    def _inclusion(self) -> Column:
        return least(col("rate") * self._preference(), lit(1.0))


def _allocate_budget(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``share``: the group's ``budget`` split by ``weight``, capped at each row's ``capacity``.

    Rows saturate in order of capacity per unit weight (water-filling). Treating any prefix of that
    order as saturated gives a ``rate`` per unit weight for the rest; the correct one maximizes it.
    """
    group_window = Window.partitionBy(*partition_cols)
    saturation_order = try_divide("capacity", "weight").asc_nulls_last(), asc("weight")
    preceding_window = group_window.orderBy(*saturation_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = group_window.orderBy(*saturation_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = col("budget") - zeroifnull(
        F.sum("capacity").over(preceding_window)
    )
    remaining_weight = F.sum("weight").over(full_window) - zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    with_rate = df.withColumn(
        "rate", when(col("weight") > 0, try_divide(remaining_budget, remaining_weight))
    )
    with_rate = with_rate.withColumn(
        "rate", zeroifnull(F.max("rate").over(group_window))
    )
    return with_rate.withColumn("share", least("capacity", col("weight") * col("rate")))


def _source_key() -> Column:
    """Build a null-safe join key from ``source``."""
    prefixed = concat(lit("="), col("source").cast("string"))
    return coalesce(prefixed, lit("")).alias("source_key")


def _row_key() -> Column:
    """Build a composite key that identifies a row by its id, source and text."""
    content_hash = xxhash64(_source_key(), sanitized_text()).alias("content")
    return struct(doc_id(), content_hash).alias("row_key")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each distinct row's size, with total ``documents`` and ``words`` across duplicates."""
    key_cols = [_row_key(), col("source").cast("string")]
    sizes = map_slices(
        docs,
        key_cols,
        [sanitized_text()],
        lambda texts: [WordSpans(texts).counts],
        "size long",
    )
    doc_sizes = sizes.groupBy("row_key", "source", "size").agg(
        count("*").alias("documents")
    )
    total_words = col("size") * col("documents")
    return doc_sizes.select(
        "*", "row_key.doc_id", _source_key(), total_words.alias("words")
    )
