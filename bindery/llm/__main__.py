"""Report on a corpus, or turn it into token files for training."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bindery.llm import queries, stages
from bindery.llm.token_files import write_token_files
from bindery.scratch import release_scratch
from bindery.session import session_builder

REPORTS = {
    report.__name__: report
    for report in (
        queries.source_mixture,
        queries.duplicate_classes,
        queries.document_languages,
        queries.token_checksums,
        queries.text_likelihoods,
        queries.benchmark_overlap,
        queries.quality_verdicts,
        queries.quality_grades,
        queries.license_labels,
        queries.secret_spans,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and clean up its scratch tables."""
    args = _build_parser().parse_args(argv)
    spark = session_builder("bindery-llm").getOrCreate()
    try:
        args.handler(spark, args)
    finally:
        release_scratch(spark)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    REPORTS[args.name](spark, args.data).write.parquet(args.out)


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    named_stages = [(stage.__name__, stage) for stage in stages.CLEANING_STAGES]
    corpus_df = stages.run_stages(spark, args.data, named_stages)
    tokenizer_path = args.tokenizer or stages.resolve_tokenizer_path(stages.TOKENIZER)
    write_token_files(corpus_df, args.out, tokenizer_path, end_id=args.end_id)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bindery.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    report_parser = subparsers.add_parser(
        "report", help="write one operator's findings as Parquet"
    )
    report_parser.set_defaults(handler=_report)
    report_parser.add_argument("name", choices=REPORTS)

    prepare_parser = subparsers.add_parser(
        "prepare", help="clean and mix the corpus, and write token files"
    )
    prepare_parser.set_defaults(handler=_prepare)
    prepare_parser.add_argument(
        "--tokenizer", help=f"by default $TOKENIZER_DIR/{stages.TOKENIZER}"
    )
    prepare_parser.add_argument("--end-id", type=int, default=stages.END_ID)

    for subparser in (report_parser, prepare_parser):
        subparser.add_argument(
            "--data", required=True, help="the folder with documents.parquet"
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
    return parser


if __name__ == "__main__":
    main()
