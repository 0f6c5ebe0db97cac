"""Convert a raw corpus to token files: filter, deduplicate, decontaminate, mix and tokenize."""

from pyspark.sql import DataFrame, SparkSession

from bindery.llm import stages

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("near_dedup", stages.deduplicate),
    ("decontamination", stages.decontaminate),
    ("source_mixing", stages.mix_sources),
    ("token_output", stages.write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return a listing of the token files' contents."""
    return stages.run_stages(spark, sf_dir, STAGES)
