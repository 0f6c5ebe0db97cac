"""Queries that run each operator on all documents in a data directory. All take ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    equal_null,
    lit,
    sha2,
    size,
    transform,
    when,
)

from bindery.llm.corpus import in_fold, read_corpus, read_table
from bindery.llm.decontamination import find_contamination
from bindery.llm.language_id import identify_languages, learn_profiles
from bindery.llm.license_scans import scan_licenses
from bindery.llm.lm_scoring import read_vocabulary, score_documents
from bindery.llm.near_duplicates import find_near_duplicate_classes
from bindery.llm.quality_classifier import grade_documents, train_quality_classifier
from bindery.llm.quality_rules import assess_quality, learn_reference_profiles
from bindery.llm.secret_scans import PATTERN_RULES, scan_secrets
from bindery.llm.stages import (
    plan_production_mixture,
    resolve_tokenizer_path,
    write_tokens,
)

SUBWORD_MODEL = "piece_bpe_32k.model"

TOXIC, JUNK, CLEAN = range(3)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    repetitions = plan_production_mixture(read_corpus(spark, data_dir)).repetitions()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return repetitions.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and flag the canonical document."""
    classes = find_near_duplicate_classes(read_corpus(spark, data_dir))
    return classes.withColumn("kept", equal_null("doc_id", "class_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a third of the documents from training."""
    documents = read_corpus(spark, data_dir)
    held_out = in_fold(1, 3)
    profiles = learn_profiles(documents.filter(~held_out))
    return _with_held_out_flag(identify_languages(documents, profiles), held_out)


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus's token files and read back each document's position, length and checksum."""
    return write_tokens(spark, read_corpus(spark, data_dir), data_dir).drop("file")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood, holding out a seventh of the documents from training."""
    documents = read_corpus(spark, data_dir)
    held_out = in_fold(2, 7)
    vocabulary = read_vocabulary(resolve_tokenizer_path(SUBWORD_MODEL))
    return _with_held_out_flag(
        score_documents(documents, vocabulary, learn_from=~held_out), held_out
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and distances under the quality rules, and whether it passes."""
    documents = read_corpus(spark, data_dir)
    return assess_quality(documents, learn_reference_profiles(documents))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document (0 = toxic, 1 = junk, 2 = clean), holding out a fifth from training."""
    documents = read_corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    quality, toxic = col("quality"), col("toxic")
    non_toxic_grade = when(quality == 0, JUNK).when(quality == 1, CLEAN)
    grade = when(toxic == 1, TOXIC).when(toxic == 0, non_toxic_grade).alias("grade")
    ratings = (
        read_table(spark, data_dir, "labels").filter(~held_out).select("doc_id", grade)
    )
    graded = grade_documents(
        documents, train_quality_classifier(documents, ratings), min_grade=CLEAN
    )
    return graded.withColumn("held_out", held_out)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, from both mentions and license notices."""

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").cast("long").alias("first_word"),
        array_max("mentions.start").cast("long").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those matching known patterns."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    pattern_kinds = [rule.kind for rule in PATTERN_RULES]
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _with_held_out_flag(df: DataFrame, held_out: Column) -> DataFrame:
    return df.select("doc_id", held_out.alias("held_out"), *df.columns[1:])
