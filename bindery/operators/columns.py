"""Column transformations and schema enforcement."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    length,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType, VarcharType

from bindery.functions.missing import blank_to_null
from bindery.schemas import replace_varchar_with_string


def project_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the leading columns to ``names`` by position and drop the rest."""
    extra_cols = [f"_surplus_{i}" for i in range(len(names), len(df.columns))]
    return df.toDF(*names, *extra_cols).select(*names)


def map_text_columns(df: DataFrame, func: Callable[[str], Column]) -> DataFrame:
    """Apply ``func`` to every string column."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: func(name) for name in string_cols})


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown for expensive expressions.

    Spark inlines a projected expression into every filter that it pushes down toward the scan. It
    does not do so for the output of a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(values)))


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast the columns to match ``schema``, and add a rejection ``reason`` column.

    Values that cannot be cast become null. ``reason`` lists every column that exceeds its
    ``varchar`` length, and is null for valid rows.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: col(field.name).try_cast(field.dataType)
        for field in replace_varchar_with_string(schema)
        if source_types[field.name] != field.dataType
    }
    typed_df = df.withColumns(casts).select(*schema.names)
    length_errors = [
        when(length(name) > limit, f"{name} is longer than {limit}")
        for name, limit in get_varchar_lengths(schema).items()
    ]
    return typed_df.withColumn("reason", blank_to_null(concat_ws("; ", *length_errors)))


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (null ``reason``, with that column dropped) and rejected rows."""
    return df.filter(isnull("reason")).drop("reason"), df.filter(isnotnull("reason"))


def get_varchar_lengths(schema: StructType) -> dict[str, int]:
    """Return the declared length of each ``varchar`` column."""
    return {
        f.name: f.dataType.length for f in schema if isinstance(f.dataType, VarcharType)
    }
