"""Fitted categorical encoders.

An encoder stores its mapping as a lookup table of ``column_name``, ``category`` and ``value``, so vocabularies
can be of any size. Categories are counted for all columns in one pass.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayrank.domain import LABEL, UNKNOWN_CATEGORY
from wayrank.functions.sql import literal_map
from wayrank.operators.ordering import add_row_number
from wayrank.operators.skew import broadcast_if_small, collect_if_small
from wayrank.sources.tables import create_literal_df
from wayrank.sources.workspace import materialize

UNSEEN_CODE = -1
UNSEEN_SHARE = 0.0

# Maps each grouped column to its source column in the users table.
GROUPED_COLUMNS = {
    "channel_group": "affiliate_channel",
    "provider_group": "affiliate_provider",
    "browser_group": "first_browser",
}


class Encoder:
    """Maps categories in ``columns`` to their values in ``entries``, defaulting to ``unseen``.

    Small lookup tables are inlined as map literals to avoid a join. Larger ones are joined once per column.
    """

    def __init__(
        self, columns: Iterable[str], entries: DataFrame, unseen: int | float | str
    ):
        self.columns = tuple(columns)
        self.unseen = unseen
        entries = entries.select("column_name", "category", "value")
        self._listed = collect_if_small(entries)
        if self._listed is None:
            self.entries = materialize(entries)
        else:
            self.entries = create_literal_df(
                entries.sparkSession, self._listed, entries.schema
            )

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Encode the fitted columns present in ``df``, replacing them or, given ``suffix``, adding new columns."""
        present_columns = [name for name in self.columns if name in df.columns]
        encode = self._by_joins if self._listed is None else self._by_maps
        return encode(df, present_columns, suffix)

    def _by_maps(self, df: DataFrame, columns: list[str], suffix: str) -> DataFrame:
        mappings = defaultdict(dict)
        for name, category, value in self._listed:
            mappings[name][category] = value
        value_type = self.entries.schema["value"].dataType.simpleString()
        default = F.lit(self.unseen)

        def encode_column(name: str) -> Column:
            return F.coalesce(
                F.try_element_at(
                    literal_map(mappings[name], value_type), F.expr(_category_sql(name))
                ),
                default,
            )

        return df.withColumns({name + suffix: encode_column(name) for name in columns})

    def _by_joins(self, df: DataFrame, columns: list[str], suffix: str) -> DataFrame:
        for name in columns:
            lookup = self.entries.filter(F.col("column_name") == name).selectExpr(
                "category AS _key", "value AS _found"
            )
            df = (
                df.join(
                    broadcast_if_small(lookup),
                    F.expr(f"{_category_sql(name)} = _key"),
                    "left",
                )
                .withColumn(name + suffix, F.coalesce("_found", F.lit(self.unseen)))
                .drop("_key", "_found")
            )
        return df


def fit_ordinal(df: DataFrame, columns: Iterable[str]) -> Encoder:
    """Fit a zero-based ordinal encoder. Categories sort as strings in code-point order, so '10' precedes '2'.

    Missing columns and the label are skipped.
    """
    input_columns = _get_encodable_columns(df, columns)
    numbered = add_row_number(
        materialize(count_categories(df, input_columns)),
        "place",
        ["category"],
        "column_name",
    )
    entries = numbered.selectExpr("column_name", "category", "int(place - 1) AS value")
    return Encoder(input_columns, entries, UNSEEN_CODE)


def fit_frequency(df: DataFrame, columns: Iterable[str]) -> Encoder:
    """Fit an encoder that maps categories to their relative frequency. Missing columns and the label are skipped."""
    input_columns = _get_encodable_columns(df, columns)
    counts = count_categories(df, input_columns).withColumn(
        "all_rows", df.selectExpr("count(*)").scalar()
    )
    entries = counts.selectExpr(
        "column_name", "category", "`count` / all_rows AS value"
    )
    return Encoder(input_columns, entries, UNSEEN_SHARE)


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and ``category``."""
    stack_args = ", ".join(f"'{name}', {_category_sql(name)}" for name in columns)
    unpivot_sql = (
        f"stack({len(columns)}, {stack_args})"
        if columns
        else "explode(CAST(NULL AS map<string, string>))"
    )
    return (
        df.selectExpr(f"{unpivot_sql} AS (column_name, category)")
        .groupBy("column_name", "category")
        .count()
    )


def group_categories(users: DataFrame, group_mapping: DataFrame) -> DataFrame:
    """Replace affiliate sources and browsers with coarser groups from a manually maintained mapping.

    Null and ``UNKNOWN_CATEGORY`` values become ``unknown``. Unmapped values become ``other``.
    """
    source_columns = GROUPED_COLUMNS.values()
    mapped = Encoder(
        source_columns, group_mapping.withColumnRenamed("group_name", "value"), "other"
    ).transform(users, "_group")
    group_exprs = (
        f"if({name} <> '{UNKNOWN_CATEGORY}', {name}_group, 'unknown') AS {group}"
        for group, name in GROUPED_COLUMNS.items()
    )
    return mapped.selectExpr(
        *(f"`{name}`" for name in users.columns if name not in source_columns),
        *group_exprs,
    )


def _category_sql(column: str) -> str:
    return f"coalesce(string(`{column}`), 'nan')"


def _get_encodable_columns(df: DataFrame, columns: Iterable[str]) -> tuple[str, ...]:
    return tuple(name for name in columns if name in df.columns and name != LABEL)
