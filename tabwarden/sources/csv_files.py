"""Read CSV files as a table, or as numbered lines for a validated load."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from tabwarden.functions.csv_fields import try_cast_value, null_if_missing
from tabwarden.functions.sql import literal, quote
from tabwarden.operators.columns import get_fields, set_columns
from tabwarden.operators.ordered import sum_before, with_window_aggregates
from tabwarden.runtime import checkpointed


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a well-formed CSV table with a header, treating tokens such as NA as null.

    ``schema`` selects columns by name and sets their types; a value that cannot be cast raises an
    error. Without it, one extra scan infers each column's type as bigint, double or string.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    df = set_columns(
        raw_df, {name: null_if_missing(quote(name)) for name in raw_df.columns}
    )
    if schema is None:
        types = _infer_types(df)
        return set_columns(
            df, {name: f"CAST({quote(name)} AS {types[name]})" for name in types}
        )
    get_fields(df, schema.names)
    return df.selectExpr(*map(_cast_field_expr, schema))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_text`` for each line of files at ``path``."""
    return number_lines(read_unnumbered_lines(spark.read, path))


def read_unnumbered_lines(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read lines in batch or streaming mode, with each line's file split offset as ``block``."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Replace ``block`` with a per-file ``line_no``. The lines must still be in read order.

    A large file is read by many tasks. Each numbers its own block, offset by the line count of the
    preceding blocks. The generated IDs are checkpointed so that both steps see the same values.
    """
    lines = checkpointed(
        raw_lines.withColumn("position", monotonically_increasing_id())
    )
    blocks = lines.groupBy("file_name", "block").agg(
        expr("min(position) AS first"), expr("count(*) AS size")
    )
    aggregates = {"earlier": sum_before("size")}
    offsets = with_window_aggregates(
        blocks, ["file_name"], ["block"], aggregates, large=False
    )
    return lines.join(offsets, ["file_name", "block"]).selectExpr(
        "file_name", "earlier + position - first + 1 AS line_no", "line_text"
    )


def _cast_field_expr(field: StructField) -> str:
    column = quote(field.name)
    type_name = field.dataType.simpleString()
    error_message = literal(f"{field.name} has a value that is no {type_name}: ")
    on_error = (
        f"if({column} IS NULL, NULL, raise_error(concat({error_message}, {column})))"
    )
    fallback = f"try_cast({column} AS {type_name})"
    return f"coalesce({try_cast_value(column, field.dataType)}, {fallback}, {on_error}) AS {column}"


def _infer_types(df: DataFrame) -> dict[str, str]:
    def all_castable_expr(name: str, data_type: str) -> str:
        return f"count({quote(name)}) = count(try_cast({quote(name)} AS {data_type}))"

    inferred_types = df.selectExpr(
        *(
            f"CASE WHEN {all_castable_expr(name, 'bigint')} THEN 'bigint' "
            f"WHEN {all_castable_expr(name, 'double')} THEN 'double' ELSE 'string' END"
            for name in df.columns
        )
    ).first()
    return dict(zip(df.columns, inferred_types))
