"""Parsing and validation of raw CSV files whose headers differ from file to file.

Spark's CSV reader maps columns by position across all files and does not expose source line numbers.
Files are therefore read as numbered lines, and each line is parsed against its own file's header.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from wayrank.errors import DataQualityError
from wayrank.functions.numbers import parse_as
from wayrank.functions.sql import exprs, literal_array
from wayrank.functions.text import strip
from wayrank.operators.ordering import add_running_total
from wayrank.operators.skew import broadcast_if_small
from wayrank.schemas import TableSpec
from wayrank.sources.folders import HIDDEN_FILE_MESSAGE
from wayrank.sources.workspace import materialize

# Field values parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

_CSV_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'
_MAX_FILES_IN_ERROR = 20
_LINES_PER_CHUNK = 2_048

# Check the comma count first, so the regex only runs on lines that could have too many fields.
_TOO_MANY_FIELDS_CONDITION = f"""octet_length(line) - octet_length(replace(line, ',')) >= header_columns
    AND regexp_count(line || ',', '{_CSV_FIELD_PATTERN}') > header_columns"""


def split_fields(line: str) -> Column:
    """Split a CSV line into unquoted fields. Lines without quotes skip the regex."""
    unquoted = (
        """if(f LIKE '"%"', replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    quoted_fields = f"transform(regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN}'), f -> {unquoted})"
    return F.expr(
        f"""if(contains({line}, '"'), {quoted_fields}, split({line}, ',', -1))"""
    )


class RawCsvFiles:
    """The raw CSV files for one table, given as rows of ``file_name``, ``line_no`` and ``line``.

    Line 1 is the header, and is null for a file that could not be read.
    """

    def __init__(self, lines_df: DataFrame, table: TableSpec):
        self.table = table
        self._headers = broadcast_if_small(self._read_headers(lines_df))
        with_headers_df = lines_df.filter("line_no = 1 OR line <> ''").join(
            self._headers, "file_name"
        )
        self._lines = with_headers_df.withColumn(
            "overlong", F.expr(_TOO_MANY_FIELDS_CONDITION)
        )
        valid_df = self._lines.filter(
            "line_no > 1 AND size(missing_columns) = 0 AND NOT overlong"
        )
        self._usable = valid_df.select("file_name", "line_no", "line", "slots")

    def _read_headers(self, lines_df: DataFrame) -> DataFrame:
        """Return each file's column count, missing required columns and schema column indexes (-1 if absent)."""
        header_names = F.transform(split_fields("line"), lambda name: strip(name))
        schema_names = literal_array(self.table.schema.names, "string")
        return (
            lines_df.filter("line_no = 1")
            .withColumns(
                {"hidden": F.isnull("line"), "line": F.coalesce("line", F.lit(""))}
            )
            .withColumn("names", header_names)
            .select(
                "file_name",
                "hidden",
                F.size("names").alias("header_columns"),
                F.array_except(
                    literal_array(self.table.required, "string"), "names"
                ).alias("missing_columns"),
                F.transform(
                    schema_names,
                    lambda name: F.array_position("names", name).cast("int") - 1,
                ).alias("slots"),
            )
        )

    def delivered_columns(self) -> list[str]:
        """Return the schema columns present in at least one file."""
        names = self.table.schema.names
        presence_flags = self._headers.selectExpr(
            *(f"any(slots[{position}] >= 0)" for position in range(len(names)))
        ).first()
        return [name for name, is_present in zip(names, presence_flags) if is_present]

    @property
    def checks(self) -> DataFrame:
        """Validation results, one row per file. A file is accepted if it has data lines and all required columns."""
        return self._files.drop("hidden")

    @cached_property
    def _files(self) -> DataFrame:
        file_stats_df = self._lines.groupBy(
            "file_name", "hidden", "header_columns", "missing_columns"
        ).agg(
            *exprs(
                "count_if(line_no > 1) AS data_lines",
                "count_if(overlong) AS overlong_lines",
            )
        )
        return materialize(
            file_stats_df.selectExpr(
                f"'{self.table.name}' AS kind",
                "file_name",
                "hidden",
                "header_columns",
                "data_lines",
                "overlong_lines",
                "missing_columns",
                "data_lines > 0 AND size(missing_columns) = 0 AS accepted",
            )
        )

    def rows(self) -> DataFrame:
        """Parse valid lines into typed rows with their source ``file_name`` and ``line_no``.

        Absent columns, missing trailing fields and unparseable numbers become null.
        """
        return self._typed(self._usable, ["file_name", "line_no"])

    def rows_in_order(self) -> DataFrame:
        """Return ``rows`` with a consecutive, 1-based ``seq``, assigned by file name and then line number.

        To avoid sorting or materializing the lines, ``seq`` is derived from a small table holding each file
        chunk's cumulative row count and skipped line numbers.
        """
        chunk_keys = ["file_name", "stretch"]
        lines_df = self._usable.withColumn(
            "stretch", F.expr(f"line_no div {_LINES_PER_CHUNK}")
        )
        gaps_expr = "array_except(sequence(min(line_no), max(line_no)), collect_list(line_no)) AS gaps"
        chunks_df = materialize(
            lines_df.groupBy(*chunk_keys).agg(
                *exprs("count(*) AS rows", "max(line_no) AS last", gaps_expr)
            )
        )
        offsets_df = add_running_total(
            chunks_df.withColumn("kind", F.lit(self.table.name)),
            "through",
            chunk_keys,
            "kind",
            "rows",
        )
        seq = F.expr(
            "through - (last - line_no) + size(filter(gaps, gap -> gap > line_no))"
        )
        numbered_df = lines_df.join(
            broadcast_if_small(offsets_df), chunk_keys
        ).withColumn("seq", seq)
        return self._typed(numbered_df, ["file_name", "line_no", "seq"])

    def _typed(self, lines_df: DataFrame, passthrough_columns: list[str]) -> DataFrame:
        null_tokens = literal_array(NULL_TOKENS, "string")

        def parse_field(position: int, field: StructField) -> Column:
            raw_value = F.expr(f"get(fields, slots[{position}])")
            return parse_as(
                F.when(~F.array_contains(null_tokens, raw_value), raw_value),
                field.dataType,
            )

        parsed_columns = {
            field.name: parse_field(position, field)
            for position, field in enumerate(self.table.schema)
        }
        return (
            lines_df.withColumn("fields", split_fields("line"))
            .withColumns(parsed_columns)
            .selectExpr(*passthrough_columns, *parsed_columns)
        )

    def quarantine(self) -> DataFrame:
        """Return the lines and files ``rows`` rejects as ``kind``, ``file_name``, ``line_no``, ``reason`` and ``content``."""
        reason = f"""CASE
            WHEN hidden THEN 'file {HIDDEN_FILE_MESSAGE}'
            WHEN size(missing_columns) > 0 THEN 'file lacks ' || array_join(missing_columns, ', ')
            WHEN overlong THEN 'line has more fields than the header'
        END AS reason"""
        invalid_lines_df = self._lines.selectExpr(
            f"'{self.table.name}' AS kind",
            "file_name",
            "line_no",
            reason,
            "line AS content",
        ).filter("reason IS NOT NULL")
        empty_files_df = self._files.filter("data_lines = 0 AND NOT hidden").selectExpr(
            "kind", "file_name", "'file has no data lines' AS reason"
        )
        return invalid_lines_df.unionByName(empty_files_df, allowMissingColumns=True)

    def enforce(self, allow_empty: bool = False) -> None:
        """Raise ``DataQualityError`` with file names and reasons if anything would be quarantined (strict mode)."""
        error_expr = f"""file_name || ': ' || if(hidden, '{HIDDEN_FILE_MESSAGE}', concat_ws('; ',
            if(data_lines = 0, 'no data lines', NULL),
            if(size(missing_columns) > 0, 'lacks ' || array_join(missing_columns, ', '), NULL),
            if(overlong_lines > 0, overlong_lines || ' overlong lines', NULL)))"""
        reject_condition = (
            "size(missing_columns) > 0" if allow_empty else "NOT accepted"
        )
        invalid_files_df = self._files.filter(
            f"{reject_condition} OR overlong_lines > 0"
        )
        sample_errors = (
            invalid_files_df.orderBy("file_name")
            .limit(_MAX_FILES_IN_ERROR)
            .selectExpr(error_expr)
            .collect()
        )
        if sample_errors:
            details = " | ".join(row[0] for row in sample_errors)
            raise DataQualityError(
                f"{invalid_files_df.count()} faulty {self.table.name} files, such as {details}"
            )
