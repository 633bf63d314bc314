"""Build the feature table (one encoded, null-free row per user) and the fitted state to transform new users."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayrank.domain import LABEL, USER_CATEGORIES
from wayrank.errors import DataQualityError
from wayrank.operators.behaviour import (
    BEHAVIOUR_FEATURES,
    DAY_PARTS,
    CATEGORICAL_FEATURES,
    SPAN_FEATURES,
    VOLUME_FEATURES,
    build_behaviour_features,
    build_behaviour_for_users,
)
from wayrank.operators.encoding import (
    UNSEEN_CODE,
    UNSEEN_SHARE,
    Encoder,
    fit_frequency,
    fit_ordinal,
)
from wayrank.operators.profiling import get_numeric_columns
from wayrank.operators.quality import require_columns
from wayrank.operators.users import DEFAULT_DATE_PARTS, clean_users, median_age
from wayrank.schemas import (
    DOUBLE,
    INT,
    LONG,
    SESSION_EVENTS,
    TEST_USERS,
    TEXT,
    TRAIN_USERS,
    TableSpec,
    struct,
)
from wayrank.session import run_concurrently
from wayrank.sources import editions, storage
from wayrank.sources.tables import create_literal_df
from wayrank.sources.workspace import materialize

log = logging.getLogger(__name__)

# Placeholder for unknown labels and for the string session features of users without events.
MISSING_CATEGORY = "None"

ORDINAL_COLUMNS = (*USER_CATEGORIES, "signup_flow")

_FEATURES = (
    "age",
    *ORDINAL_COLUMNS,
    *DEFAULT_DATE_PARTS,
    *BEHAVIOUR_FEATURES,
    "no_session",
)
_FEATURE_TYPES = {
    **dict.fromkeys(_FEATURES, DOUBLE),
    **dict.fromkeys(
        (
            *ORDINAL_COLUMNS,
            *DEFAULT_DATE_PARTS,
            *DAY_PARTS,
            "high_activity_flag",
            "no_session",
        ),
        INT,
    ),
    **dict.fromkeys(VOLUME_FEATURES, LONG),
    **dict.fromkeys(SPAN_FEATURES, TEXT),
}
FEATURE_TABLE = TableSpec(
    "feature table",
    struct(id=TEXT, **_FEATURE_TYPES, **{LABEL: TEXT}),
    (*_FEATURES, LABEL),
)

_STATE_SCHEMA = struct(kind=TEXT, column_name=TEXT, category=TEXT, value=DOUBLE)


@dataclass(frozen=True)
class FeatureState:
    """The median age, encoders and feature list fitted on the training users."""

    age_median: float | None
    ordinal: Encoder
    frequency: Encoder
    features: tuple[str, ...]

    def __post_init__(self) -> None:
        if LABEL in (*self.ordinal.columns, *self.frequency.columns):
            raise DataQualityError(
                f"the fitted state holds an encoder for the label {LABEL}"
            )

    def transform(
        self, users_df: DataFrame, events_df: DataFrame, lenient: bool = False
    ) -> DataFrame:
        """Build the feature table for the given users without refitting.

        Raises if a fitted feature's input column is missing. With ``lenient``, such features are skipped
        with a warning, and only the required columns must be present.
        """
        require_columns(users_df, TRAIN_USERS.required, "users")
        cleaned_df = clean_users(users_df, self.age_median)
        joined_df = join_behaviour_features(
            cleaned_df, build_behaviour_for_users(cleaned_df, events_df)
        )
        if not lenient:
            return self.encode(joined_df)
        for name in sorted(
            {*TEST_USERS.schema.names, *SESSION_EVENTS.optional}
            - {*users_df.columns, *events_df.columns}
        ):
            log.warning("the delivery lacks the column %s, which is skipped", name)
        for name in sorted(set(self.features) - set(joined_df.columns)):
            log.warning("the feature %s is left out", name)
        return replace(
            self,
            features=tuple(name for name in self.features if name in joined_df.columns),
        ).encode(joined_df)

    def encode(self, joined_df: DataFrame) -> DataFrame:
        """Encode cleaned users joined with their behaviour features, and fill any remaining nulls."""
        require_columns(joined_df, self.features, "inputs of the fitted features")
        encoded_df = self.frequency.transform(self.ordinal.transform(joined_df))
        return (
            encoded_df.selectExpr(
                "id", *self.features, *{LABEL} & set(joined_df.columns)
            )
            .fillna(0)
            .fillna(MISSING_CATEGORY)
        )

    def entries(self) -> DataFrame:
        """Return the state as rows of ``kind``, ``column_name``, ``category`` and ``value``."""
        spark = self.ordinal.entries.sparkSession
        entries_df = create_literal_df(
            spark, [("median", "age", "", self.age_median)], _STATE_SCHEMA
        )
        for kind, encoder in (("ordinal", self.ordinal), ("frequency", self.frequency)):
            entries_df = entries_df.union(
                encoder.entries.selectExpr(
                    f"'{kind}'", "column_name", "category", "double(value)"
                )
            )
        return entries_df

    def save(self, location: str) -> editions.Edition:
        """Publish the state as a new version at ``location``."""
        with editions.publishing(
            self.ordinal.entries.sparkSession, location
        ) as version:
            self.entries().write.parquet(version.part("entries"))
            version.manifest.update(
                age_median=self.age_median,
                ordinal_columns=self.ordinal.columns,
                frequency_columns=self.frequency.columns,
                features=self.features,
            )
        return version

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "FeatureState":
        """Load the current version of the state from ``location``. Raises if none exists."""
        version = editions.get_current_version(spark, location, "fitted feature state")
        manifest = version.manifest
        path = storage.require_path(
            spark, version.part("entries"), "fitted feature state"
        )
        entries_df = spark.read.schema(_STATE_SCHEMA).parquet(path)

        def load_encoder(kind: str, value_type: str, unseen_value: float) -> Encoder:
            encoder_df = entries_df.filter(f"kind = '{kind}'").withColumn(
                "value", F.col("value").cast(value_type)
            )
            return Encoder(
                tuple(manifest[f"{kind}_columns"]),
                encoder_df.drop("kind"),
                unseen_value,
            )

        return cls(
            manifest["age_median"],
            load_encoder("ordinal", "int", UNSEEN_CODE),
            load_encoder("frequency", "double", UNSEEN_SHARE),
            tuple(manifest["features"]),
        )


def join_behaviour_features(users_df: DataFrame, behaviour_df: DataFrame) -> DataFrame:
    """Left join behaviour features onto users.

    Cold-start users get ``no_session`` = 1, with 0 for numeric features and ``MISSING_CATEGORY`` for strings.
    """
    feature_columns = [name for name in behaviour_df.columns if name != "user_id"]
    return (
        users_df.join(behaviour_df, F.expr("id = user_id"), "left")
        .withColumn("no_session", F.expr("int(user_id IS NULL)"))
        .drop("user_id")
        .fillna(0, feature_columns)
        .fillna(MISSING_CATEGORY, feature_columns)
    )


def fit_features(
    users_df: DataFrame, events_df: DataFrame
) -> tuple[FeatureState, DataFrame]:
    """Fit the state on training users and return it with their feature table.

    The clickstream is aggregated and joined once. Fitting and encoding both reuse the materialized result.
    """
    require_columns(users_df, TRAIN_USERS.required, "users")
    spark = users_df.sparkSession
    age_median, behaviour_df = run_concurrently(
        spark,
        [lambda: median_age(users_df), lambda: build_behaviour_features(events_df)],
    )
    joined_df = materialize(
        join_behaviour_features(clean_users(users_df, age_median), behaviour_df)
    )
    ordinal_encoder, frequency_encoder = run_concurrently(
        spark,
        [
            lambda: fit_ordinal(joined_df, ORDINAL_COLUMNS),
            lambda: fit_frequency(joined_df, CATEGORICAL_FEATURES),
        ],
    )
    feature_columns = tuple(
        name for name in joined_df.columns if name not in ("id", LABEL)
    )
    state = FeatureState(
        age_median, ordinal_encoder, frequency_encoder, feature_columns
    )
    return state, state.encode(joined_df)


def assemble_features(features_df: DataFrame) -> Column:
    """Assemble all numeric columns of a feature table, sorted by name, into a ``features`` float array."""
    elements_sql = ", ".join(
        f"float(coalesce(`{name}`, 0))"
        for name in sorted(get_numeric_columns(features_df))
    )
    return F.expr(f"array({elements_sql}) AS features")


def select_training_points(features_df: DataFrame) -> DataFrame:
    """Select ``id``, ``label`` and ``features`` for labelled users."""
    require_columns(features_df, [LABEL], FEATURE_TABLE.name)
    return features_df.filter(f"{LABEL} <> '{MISSING_CATEGORY}'").select(
        "id", F.col(LABEL).alias("label"), assemble_features(features_df)
    )


def downcast_features(features_df: DataFrame) -> DataFrame:
    """Downcast behaviour features from 64 to 32 bits, for consumers that load the table into memory.

    Counts that would overflow are capped at the maximum 32-bit integer.
    """
    cast_templates = {"double": "float({})", "bigint": f"int(least({{}}, {2**31 - 1}))"}
    wide_dtypes = {
        name: dtype
        for name, dtype in features_df.dtypes
        if name in BEHAVIOUR_FEATURES and dtype in cast_templates
    }
    return features_df.withColumns(
        {
            name: F.expr(cast_templates[dtype].format(name))
            for name, dtype in wide_dtypes.items()
        }
    )
