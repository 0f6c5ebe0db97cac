"""Read collections of nested documents with an explicit schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, posexplode, split, when
from pyspark.sql.types import StructType

from bindery.functions.json_text import is_json_object, parse_document
from bindery.operators.partitioning import repartition_for_parallelism
from bindery.scratch import materialize
from bindery.sources.files import decode_file_content, is_directory_backed
from bindery.sources.lines import read_numbered_lines


@dataclass(frozen=True)
class Connector:
    """Settings for reading a collection from an installed data source, e.g. a document database."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


def read_documents(
    spark: SparkSession,
    path: str | None,
    schema: StructType,
    source: str = "json",
    /,
    **options,
) -> DataFrame:
    """Read a full collection from a JSON Lines export or the installed connector ``source``.

    Missing fields are null and unknown fields are ignored. A corrupt export fails the read, because
    jobs that fully refresh a table from the collection would otherwise silently lose documents.
    """
    reader = spark.read.format(source).schema(schema).option("mode", "FAILFAST")
    return reader.options(**options).load(path)


def read_json_lines(
    files: DataFrame, schema: StructType, json_fields: Sequence[str] = ()
) -> DataFrame:
    """Return each non-blank line with its file metadata and 1-based ``line_no``.

    A line holding one complete JSON object is parsed into ``document``; others stay in ``line``.
    """
    file_metadata = files.drop("content")
    if is_directory_backed(files):
        lines = read_numbered_lines(files).join(
            materialize(file_metadata, "dump-files"), "uri"
        )
    else:
        numbered = posexplode(split(decode_file_content(), "\n")).alias("index", "line")
        lines = repartition_for_parallelism(
            files.select(*file_metadata.columns, numbered)
        )
        lines = lines.withColumn("line_no", col("index").cast("bigint") + 1)
    document = when(is_json_object("line"), parse_document("line", schema, json_fields))
    return (
        lines.filter(col("line").rlike(r"\S"))
        .select(*file_metadata.columns, "line_no", "line", document.alias("document"))
        .withColumn("line", when(isnull("document"), col("line")))
    )


def get_valid_documents(lines: DataFrame) -> DataFrame:
    """Return the documents parsed by ``read_json_lines``, with their fields as columns."""
    return (
        lines.filter(isnull("line")).select("*", "document.*").drop("line", "document")
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the file, line number and text of each line that ``get_valid_documents`` excludes."""
    return lines.filter(isnotnull("line")).drop("document")
