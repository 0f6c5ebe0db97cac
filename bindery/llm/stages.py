"""Pipeline stages from a raw corpus to token files, each with its production settings.

A stage takes ``(spark, documents, data_dir)``. All but the last preserve the input columns,
including extra columns of any name. Texts are never truncated, and empty input produces empty
output.
"""

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from bindery.llm.corpus import read_corpus, read_table
from bindery.llm.decontamination import drop_contaminated
from bindery.llm.mixing import Mixture, assign_cyclic_weights, plan_mixture
from bindery.llm.near_duplicates import drop_near_duplicates
from bindery.llm.quality_rules import drop_low_quality, learn_reference_profiles
from bindery.llm.token_files import verify_token_files, write_token_files
from bindery.scratch import materialize, allocate_scratch_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def filter_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlike prose in any corpus language.

    Null and empty texts count as too short. A null ``lang`` is allowed, and duplicate rows are all
    kept or all dropped.
    """
    return drop_low_quality(documents, learn_reference_profiles(documents))


def deduplicate(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Null ids sort last, and identical rows collapse to one.
    """
    return drop_near_duplicates(documents)


def decontaminate(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain text from the benchmark table in ``data_dir``.

    Null and empty texts never match and are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(documents, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source has its target share of the words.

    Copies keep their ``doc_id``. Null counts as a separate source, and a null text has no words.
    """
    return plan_production_mixture(documents).sample(documents)


CLEANING_STAGES = (filter_quality, deduplicate, decontaminate, mix_sources)


def write_tokens(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Write token files to scratch space, read them back, and return one row per document.

    A null or empty text encodes to just the end id. Null ids sort first, and duplicates are kept.
    """
    output_dir = allocate_scratch_dir(spark, "token-files")
    write_token_files(
        documents, output_dir, resolve_tokenizer_path(TOKENIZER), end_id=END_ID
    )
    return verify_token_files(spark, output_dir)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages in order on the corpus in ``data_dir``, materializing each result."""
    documents = read_corpus(spark, data_dir)
    for name, stage in stages:
        documents = materialize(stage(spark, documents, data_dir), name)
    return documents


def plan_production_mixture(documents: DataFrame) -> Mixture:
    """Plan a mixture with the corpus's word count, cyclic weights 5, 2, 1 and at most 3 epochs."""
    return plan_mixture(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
