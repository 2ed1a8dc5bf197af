"""Load untrusted CSV exports, where each file has its own header and any line may be malformed.

The input is a DataFrame of ``file_name``, 1-based ``line_no`` and ``line_text``. Each line is
joined to its file's header, so a file of any size is parsed in parallel across its partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tabwarden.functions import csv_fields
from tabwarden.functions.sql import array_of, literal, literals, quote
from tabwarden.operators.joins import build_pushdown_filter, small_lookup_join
from tabwarden.runtime import cached, checkpointed
from tabwarden.sources.published import UpsertTable, VersionedFolder

_LINE = csv_fields.strip_carriage_return("line_text")
_IS_DATA_LINE = f"line_no != 1 AND {_LINE} != ''"
_STRUCTURE_ERROR = """CASE
    WHEN coalesce(array_min(positions), -1) < 0 THEN 'missing_columns'
    WHEN fields IS NULL THEN 'broken_quoting'
    WHEN size(fields) != width THEN 'wrong_field_count' END"""

_METADATA_SCHEMA = (
    "file_name string, line_no bigint, line_text string, reason string, "
    "missing_columns array<string>, has_header boolean, complete_to bigint, part string"
)


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return ``header_line`` and, if parseable, column ``names`` for each file with a header."""
    header = f"{csv_fields.strip_byte_order_mark(_LINE)} AS header"
    headers = lines.filter("line_no = 1").selectExpr(
        "file_name", "line_text AS header_line", header
    )
    names = f"{csv_fields.split_fields('header')} AS names"
    return headers.selectExpr("file_name", "true AS has_header", "header_line", names)


def validate_files(
    lines: DataFrame, required_columns: Sequence[str], target: str
) -> DataFrame:
    """Return each file's missing required columns, data line count and validation ``verdict``."""
    line_counts = lines.groupBy("file_name").agg(
        expr(f"count_if({_IS_DATA_LINE}) AS data_lines")
    )
    verdict_expr = f"""CASE
        WHEN size(missing_columns) > 0 THEN 'missing_columns'
        WHEN size({_missing_columns_expr([target])}) > 0 THEN 'missing_target'
        WHEN data_lines = 0 THEN 'empty'
        ELSE 'valid' END"""
    return (
        line_counts.join(extract_file_headers(lines), "file_name", "left")
        .selectExpr(
            "*", f"{_missing_columns_expr(required_columns)} AS missing_columns"
        )
        .selectExpr(
            "file_name", "missing_columns", "data_lines", f"{verdict_expr} AS verdict"
        )
    )


def parse_lines(lines: DataFrame, schema: StructType, key: Sequence[str]) -> DataFrame:
    """Parse data lines into the columns of ``schema`` and a rejection ``reason``, null if valid.

    Columns are matched by name, so column order and extra columns are ignored.
    """
    positions = (f"array_position(names, {literal(name)}) - 1" for name in schema.names)
    layouts = extract_file_headers(lines).selectExpr(
        "file_name",
        "has_header",
        "array_size(names) AS width",
        f"{array_of(positions, 'int')} AS positions",
    )
    data_df = lines.filter(_IS_DATA_LINE).selectExpr(
        "file_name", "line_no", f"{_LINE} AS line_text"
    )
    raw_values = (
        f"transform(positions, at -> {csv_fields.null_if_missing('get(fields, at)')})"
    )
    split_df = (
        small_lookup_join(data_df, layouts, ["file_name"])
        .selectExpr("*", f"{csv_fields.split_fields('line_text')} AS fields")
        .selectExpr(
            *data_df.columns,
            "has_header IS NOT NULL AS has_header",
            f"{_STRUCTURE_ERROR} AS _fault",
            f"{raw_values} AS _texts",
        )
    )
    typed_df = _with_typed_columns(split_df, schema)
    key_checks = [
        f"if({quote(c)} IS NULL, {literal(f'missing_key {c}')}, NULL)" for c in key
    ]
    errors = ", ".join(["_fault", "concat('bad_number in ', _bad_column)", *key_checks])
    reason = f"coalesce({errors}) AS reason"
    return typed_df.selectExpr(
        *data_df.columns, "has_header", reason, *map(quote, schema.names)
    )


def summarize_rejections(parsed_df: DataFrame) -> DataFrame:
    """Return ``n_lines`` and ``first_line_no`` per file and ``reason`` from ``parse_lines``."""
    return (
        parsed_df.groupBy("file_name", "reason").agg(
            expr("count(reason) AS n_lines"), expr("min(line_no) AS first_line_no")
        )
        # A filter on reason itself would be pushed down, causing every line to be parsed twice.
        .filter("n_lines > 0")
    )


class ExportTable:
    """The typed rows of all loaded export files, plus rejected lines and files with their reasons.

    Each load commits its rows, rejected lines and file metadata atomically as one version. Loads
    are idempotent because previously loaded lines are skipped. A file may arrive in chunks, in any
    order; lines that arrive before their header stay pending until it is loaded.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        self._folder = VersionedFolder(spark, path)
        self._schema = schema
        self._key = key
        self._stored = StructType.fromDDL(f"{schema.toDDL()}, {_METADATA_SCHEMA}")

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> ExportTable | None:
        """Open the export table at ``path``, or return None if the path does not hold one."""
        fs = VersionedFolder(spark, path).files
        if not (fs.is_folder(path) and fs.exists(f"{path}/_exports.json")):
            return None
        metadata = fs.read_json(f"{path}/_exports.json")
        return cls(spark, path, StructType.fromDDL(metadata["schema"]), metadata["key"])

    def load(self, lines: DataFrame) -> None:
        """Load ``lines``, skipping any that were already loaded."""
        if self._folder.is_empty():
            metadata = {"schema": self._schema.toDDL(), "key": self._key}
            self._folder.files.write_json(
                f"{self._folder.path}/_exports.json", metadata
            )
        elif (lines := self._outstanding(lines)).isEmpty():
            return
        # Cache the headers: line and file entries both need them, and extracting them takes a scan.
        with cached(extract_file_headers(lines)) as headers, self._folder.new_version(
            "load"
        ) as staging_path:
            file_entries = self._file_entries(lines, headers)
            entries = self._line_entries(lines).unionByName(
                file_entries, allowMissingColumns=True
            )
            entries.write.partitionBy("part").parquet(staging_path)

    def rows(self) -> DataFrame:
        """Return the loaded rows with their source ``file_name`` and ``line_no``."""
        return self._part("rows").select(
            "file_name", "line_no", *map(quote, self._schema.names)
        )

    def rejected_lines(self) -> DataFrame:
        """Return the text and ``reason`` of lines that were rejected or still lack a header."""
        files_with_header = self._part("files").filter("has_header")
        pending = self._part("waiting").join(
            files_with_header, "file_name", "left_anti"
        )
        rejected = self._part("rejected").unionByName(pending)
        return rejected.select("file_name", "line_no", "line_text", "reason")

    def rejected_files(self) -> DataFrame:
        """Return the fully rejected files and the columns missing from their headers."""
        verdict = expr("max(struct(has_header, reason, missing_columns)) AS verdict")
        files = self._part("files").groupBy("file_name").agg(verdict)
        rejected = files.filter("verdict.reason IS NOT NULL")
        return rejected.select("file_name", "verdict.reason", "verdict.missing_columns")

    def file_report(self) -> DataFrame:
        """Return each file's header status and its loaded and rejected line counts."""
        pending_count = "if(bool_or(has_header), 0, count_if(part = 'waiting'))"
        return (
            self._part("rows", "rejected", "waiting", "files")
            .groupBy("file_name")
            .agg(
                expr("bool_or(part = 'files' AND reason IS NULL) AS header_ok"),
                expr("count_if(part = 'rows') AS loaded_lines"),
                expr(
                    f"count_if(part = 'rejected') + {pending_count} AS rejected_lines"
                ),
            )
        )

    def sizes(self) -> Row:
        """Return the total counts of ``rows``, ``rejected_lines`` and ``rejected_files``."""
        totals = self.file_report().selectExpr(
            "nvl(sum(loaded_lines), 0) AS rows",
            "nvl(sum(rejected_lines), 0) AS rejected_lines",
            "count_if(NOT header_ok) AS rejected_files",
        )
        return totals.first()

    def _outstanding(self, lines: DataFrame) -> DataFrame:
        """Return new lines, the stored headers they need, and pending lines whose header arrived.

        Previously loaded lines are read only if a file has lines beyond its high-water mark,
        ``complete_to``.
        """
        index = checkpointed(
            self._known_files().read(build_pushdown_filter(lines, "file_name"))
        )
        high_water_marks = index.select("file_name", "complete_to")
        joined = small_lookup_join(lines, high_water_marks, ["file_name"])
        new_lines = joined.filter("line_no > nvl(complete_to, 0)")
        candidates = checkpointed(
            new_lines.filter("complete_to IS NOT NULL").drop("complete_to")
        )
        new_lines = new_lines.filter("complete_to IS NULL").drop("complete_to")
        if candidates.isEmpty():
            return new_lines

        stored = self._part("rows", "rejected", "waiting").filter(
            build_pushdown_filter(candidates, "file_name")
        )
        headers = index.filter("has_header").selectExpr(
            "file_name", "1L AS line_no", "line_text"
        )
        keys = ["file_name", "line_no"]
        added = checkpointed(
            candidates.join(stored, keys, "anti").join(headers, keys, "anti")
        )
        required_headers = headers.join(
            added.select("file_name").distinct(), "file_name", "semi"
        )
        pending = stored.filter("part = 'waiting'").select(new_lines.columns)
        new_headers = added.filter("line_no = 1")
        retry_lines = small_lookup_join(
            pending, new_headers, ["file_name"], "left_semi"
        )
        return (
            new_lines.unionByName(added)
            .unionByName(required_headers)
            .unionByName(retry_lines)
        )

    def _known_files(self) -> UpsertTable:
        """Return the compact index of loaded files, after upserting any loads not yet indexed."""
        folder, fs = self._folder, self._folder.files
        schema = (
            "file_name string, has_header boolean, line_text string, complete_to bigint"
        )

        def merge_file_entries(entries: DataFrame) -> DataFrame:
            max_exprs = (F.max(name).alias(name) for name in entries.columns[1:])
            return entries.groupBy("file_name").agg(*max_exprs)

        index = UpsertTable(
            folder.spark, f"{folder.path}/_files", schema, merge_file_entries
        )
        progress_path = f"{folder.path}/_files/listed_loads.json"
        latest = folder.last_number()
        last_indexed = fs.read_json(progress_path) if fs.exists(progress_path) else 0
        if last_indexed < latest:
            paths = [
                folder.numbered(version)
                for version in range(last_indexed + 1, latest + 1)
            ]
            index.merge(folder.read(paths, self._stored).filter("part = 'files'"))
            fs.write_json(progress_path, latest)
        return index

    def _line_entries(self, lines: DataFrame) -> DataFrame:
        partition = "if(reason IS NULL, 'rows', if(has_header, 'rejected', 'waiting'))"
        return parse_lines(lines, self._schema, self._key).withColumns(
            {
                "line_text": expr("if(reason IS NULL, NULL, line_text)"),
                "part": expr(partition),
            }
        )

    def _file_entries(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        """Return each file's header and last line number in this load, or 0 if there are gaps."""
        return (
            lines.groupBy("file_name")
            .agg(expr("if(count(*) = max(line_no), count(*), 0) AS complete_to"))
            .join(headers, "file_name", "left")
            .selectExpr(
                "file_name",
                "complete_to",
                "header_line AS line_text",
                "has_header IS NOT NULL AS has_header",
                f"{_missing_columns_expr(self._schema.names)} AS missing_columns",
            )
            .selectExpr(
                "*", "if(size(missing_columns) > 0, 'missing_columns', NULL) AS reason"
            )
            .withColumn("part", lit("files"))
        )

    def _part(self, *partitions: str) -> DataFrame:
        stored = self._folder.read(self._folder.versions(), self._stored)
        return stored.filter(f"part IN ({literals(partitions)})")


def _missing_columns_expr(columns: Sequence[str]) -> str:
    return f"array_except({array_of(map(literal, columns), 'string')}, coalesce(names, array()))"


def _with_typed_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the ``_texts`` array to typed columns; ``_bad_column`` names the first that fails.

    Columns of the same type share one ``transform``, keeping the generated code small enough to
    compile.
    """
    transforms, error_exprs, columns = [], [], []
    for type_index, data_type in enumerate(
        dict.fromkeys(field.dataType for field in schema)
    ):
        positions = [
            pos for pos, field in enumerate(schema) if field.dataType == data_type
        ]
        positions_expr, alias = f"array({literals(positions)})", f"_values_{type_index}"
        cast_expr = csv_fields.try_cast_value("_texts[at]", data_type)
        transforms.append(f"transform({positions_expr}, at -> {cast_expr}) AS {alias}")
        error_position = "if(value IS NULL AND _texts[at] IS NOT NULL, at, NULL)"
        error_exprs.append(
            f"zip_with({positions_expr}, {alias}, (at, value) -> {error_position})"
        )
        columns += [
            f"{alias}[{i}] AS {quote(schema[pos].name)}"
            for i, pos in enumerate(positions)
        ]
    bad_column = f"get(array({literals(schema.names)}), array_min(concat({', '.join(error_exprs)})))"
    return df.selectExpr("*", *transforms).selectExpr(
        "*", *columns, f"{bad_column} AS _bad_column"
    )
