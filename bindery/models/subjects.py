"""Text classifier that predicts a book's subject section."""

import math
from collections.abc import Mapping

from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_list,
    concat_ws,
    explode,
    isnull,
    lit,
    log,
    log1p,
    map_from_arrays,
    map_from_entries,
    size,
    struct,
    when,
    zeroifnull,
)

from bindery.functions.text import replace_literal, strip_html
from bindery.operators.joins import inner_lookup, semi_join
from bindery.operators.partitioning import repartition_for_parallelism
from bindery.plans.catalog.books import extract_main_section
from bindery.scratch import materialize
from bindery.sources.feeds import read_feed

# One in every N labelled documents is held out for testing.
HOLDOUT_INTERVAL = 5

_SMOOTHING = 0.5

# Log likelihoods are summed as integer multiples of this, so summation order cannot affect ties.
_FIXED_POINT_UNIT = 1e-6


def suggest_sections(books: DataFrame) -> DataFrame:
    """Predict each document's section using naive Bayes on its title and description.

    Most words are evenly distributed across sections, and their noise would outweigh the few
    discriminative ones, so the vocabulary is limited to words that are significant in a test of
    independence. Weights are kept in a DataFrame, so there is no limit on vocabulary size.
    """
    documents = materialize(
        _tokenize_and_label(repartition_for_parallelism(books)), "book-words"
    )
    train = documents.filter(col("split") == "train")
    section_totals = (
        train.groupBy("section").agg(F.count("*"), F.sum(size("words"))).collect()
    )
    word_counts = materialize(
        _count_significant_words(
            train, {section: n for section, _, n in section_totals}
        ),
        "word-weights",
    )
    # Each significant word penalizes all sections, then adds a gain to those it was observed in.
    gain = (
        F.round(log1p(col("count") / _SMOOTHING) / _FIXED_POINT_UNIT)
        .cast("bigint")
        .alias("gain")
    )
    weights = word_counts.select("word", "section", gain).union(
        word_counts.select("word", lit(""), lit(1)).distinct()
    )
    document_gains = (
        inner_lookup(
            documents.select("doc_id", explode("words").alias("word")), weights, "word"
        )
        .groupBy("doc_id", "section")
        .agg(F.sum("gain").alias("gain"))
        .groupBy("doc_id")
        .agg(map_from_entries(collect_list(struct("section", "gain"))).alias("gains"))
    )
    prediction = _predict_section(
        word_counts, {section: n for section, n, _ in section_totals}
    )
    return documents.join(document_gains, "doc_id", "left").select(
        "doc_id", "split", "section", prediction.alias("predicted_section")
    )


def subject_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted subject section and its actual section, if any."""
    return suggest_sections(read_feed(spark, data_dir, "books"))


def _tokenize_and_label(books: DataFrame) -> DataFrame:
    section = extract_main_section()
    split = (
        when(isnull(section), "unlabelled")
        .when(col("doc_id") % HOLDOUT_INTERVAL == 0, "test")
        .otherwise("train")
    )
    description = strip_html(replace_literal("description", "<", " <"))
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{M}\p{N}]+"
    )
    return tokenizer.transform(
        books.withColumn("text", concat_ws(" ", "title", description))
    ).select(
        "doc_id",
        split.alias("split"),
        section.alias("section"),
        array_distinct("words").alias("words"),
    )


def _count_significant_words(
    train: DataFrame, words_per_section: Mapping[str, int]
) -> DataFrame:
    """Count words by section, keeping those with a G statistic over two sigma above chance."""
    total_words = max(sum(words_per_section.values()), 1)
    dof = max(len(words_per_section) - 1, 1)
    sections = lit(list(words_per_section)).cast("array<string>")
    shares = lit([n / total_words for n in words_per_section.values()]).cast(
        "array<double>"
    )
    count = col("count")
    expected_share = map_from_arrays(sections, shares)[col("section")]
    g_statistic = 2 * (
        F.sum(count * log(count / expected_share)) - F.sum(count) * log(F.sum(count))
    )
    words = train.select("section", explode("words").alias("word"))
    word_counts = words.groupBy("word", "section").count()
    word_stats = word_counts.groupBy("word").agg(g_statistic.alias("statistic"))
    significant_words = word_stats.filter(
        col("statistic") > dof + 2 * math.sqrt(2 * dof)
    )
    return semi_join(word_counts, significant_words, "word")


def _predict_section(
    word_counts: DataFrame, docs_per_section: Mapping[str, int]
) -> Column:
    """Return the top-scoring section for a document's ``gains``; ties go to the first by name."""
    vocab_size = word_counts.select("word").distinct().count()
    section_totals = dict(word_counts.groupBy("section").sum("count").collect())

    def score_section(section: str) -> Column:
        word_penalty = math.log(
            max(section_totals.get(section, 0) / _SMOOTHING + vocab_size, 1)
        )
        gain, n_significant = (zeroifnull(col("gains")[key]) for key in (section, ""))
        cost = (
            n_significant * word_penalty
            - gain * _FIXED_POINT_UNIT
            - math.log(docs_per_section[section])
        )
        return struct(cost.alias("cost"), lit(section).alias("section"))

    no_candidates = array().cast("array<struct<cost: double, section: string>>")
    candidates = (
        array(*map(score_section, docs_per_section))
        if docs_per_section
        else no_candidates
    )
    return array_min(candidates)["section"]
