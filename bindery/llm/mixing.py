"""Mix sources to target weights with capped water-filling, using only DataFrame operations."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    floor,
    get,
    isnan,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from bindery.llm.corpus import sanitized_text
from bindery.operators.joins import inner_lookup, left_lookup
from bindery.operators.running import with_exclusive_running_total
from bindery.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"

# A draw is a 63-bit hash. Smaller right shifts give finer strata, ending with the draw itself.
_STRATUM_SHIFTS = (63, 55, 47, 0)


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that sets each document's copy count, stored as one row per source.

    A document is sampled ``whole_epochs`` times, plus once more if its seeded draw is at most its
    source's ``last_draw``. This allows sampling without shuffling the text column.
    """

    sources: DataFrame
    sizes: DataFrame
    seed: int

    def repetitions(self) -> DataFrame:
        """Return each planned document's source, ``size``, ``source_size``, ``target`` and ``copies``."""
        return left_lookup(self.sizes, self.sources, "source").select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
        )

    def sample(self, documents: DataFrame) -> DataFrame:
        """Repeat each document by its planned copy count, preserving all columns."""
        with_draws = documents.select(
            struct("*").alias("row"), "source", _seeded_draw(self.seed)
        )
        repeats = explode(array_repeat(lit(True), _copy_count().cast("int")))
        return (
            left_lookup(with_draws, self.sources, "source")
            .select("row", repeats)
            .select("row.*")
        )


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> Mixture:
    """Allocate ``budget_share`` times the corpus word count across sources by ``(source, weight)``.

    Each source's target is capped at ``max_epochs`` times its word count. The excess is
    redistributed by weight, or dropped if all sources are capped. A target is filled with whole
    epochs and then with additional documents in seeded random order, to within half a document.

    Null is treated as a regular source. Multiple weights for a source are summed, and sources with
    no positive weight or no words are excluded. Rows with the same id and text get the same copy
    count.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive."
        )
    size = regexp_count(sanitized_text(), lit(_WORD)).cast("long").alias("size")
    sizes = materialize(
        documents.select("doc_id", "source", size, _seeded_draw(seed)), "sizes"
    )
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    sources = left_lookup(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        valid_weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        ),
        "source",
    ).fillna(0, "weight")
    targets = _water_fill(materialize(sources, "sources"), budget_share, max_epochs)
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    targets = targets.withColumn("whole_epochs", epochs)
    plan = left_lookup(targets, _find_draw_thresholds(sizes, targets), "source")
    return Mixture(materialize(plan, "mixture"), sizes, seed)


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = documents.select("source", isnull("source").alias("unnamed")).distinct()
    ranked = with_exclusive_running_total(
        sources, "rank", lit(1), ["unnamed", "source"]
    )
    weight = get(lit([float(w) for w in cycle]), (col("rank") % len(cycle)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def _seeded_draw(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1).alias("draw")


def _copy_count() -> Column:
    return col("whole_epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)


def _water_fill(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Increase the words per unit weight until uncapped sources absorb the remaining budget."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(budget_share)
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = max(level, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _find_draw_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the draw threshold that fills each source's final partial epoch.

    Per-stratum sums locate the threshold, and only that stratum is subdivided. Regardless of source
    size, a window partition therefore holds 256 sums or 1/65,536 of the source's documents.
    """
    words, remaining = col("words"), col("wanted")
    preceding_words = (
        F.sum(words).over(Window.partitionBy("source").orderBy("stratum")) - words
    )
    partial_epoch_words = col("target") - col("whole_epochs") * col("source_size")
    boundary = targets.select(
        "source", lit(0).alias("stratum"), partial_epoch_words.alias("wanted")
    )
    for coarse, fine in pairwise(shiftright("draw", bits) for bits in _STRATUM_SHIFTS):
        strata = sizes.groupBy("source", coarse.alias("within"), fine.alias("stratum"))
        parents = boundary.select("source", col("stratum").alias("within"), "wanted")
        boundary = (
            inner_lookup(
                strata.agg(F.sum("size").alias("words")), parents, ["source", "within"]
            )
            .withColumn("wanted", remaining - preceding_words)
            .filter((remaining > 0) & (remaining <= words))
        )
    last_draw = col("stratum") - (remaining < words / 2).cast("int")
    return boundary.select("source", last_draw.alias("last_draw"))
