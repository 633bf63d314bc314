"""Explicit schemas for all inputs. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wayrank.domain import LABEL

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """An input table's name, schema and the optional columns that source files may omit."""

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return sorted(set(self.schema.names) - set(self.optional))


def _get_columns_except(schema: StructType, *excluded: str) -> tuple[str, ...]:
    return tuple(name for name in schema.names if name not in excluded)


_ACCOUNT_SCHEMA = struct(
    id=TEXT,
    date_account_created=TEXT,
    timestamp_first_active=LONG,
    date_first_booking=TEXT,
    gender=TEXT,
    age=DOUBLE,
    signup_method=TEXT,
    signup_flow=INT,
    language=TEXT,
    affiliate_channel=TEXT,
    affiliate_provider=TEXT,
    first_affiliate_tracked=TEXT,
    signup_app=TEXT,
    first_device_type=TEXT,
    first_browser=TEXT,
)
_LABELLED_ACCOUNT_SCHEMA = StructType([*_ACCOUNT_SCHEMA, StructField(LABEL, TEXT)])
_EVENT_SCHEMA = struct(
    user_id=TEXT,
    action=TEXT,
    action_type=TEXT,
    action_detail=TEXT,
    device_type=TEXT,
    secs_elapsed=DOUBLE,
    timestamp=TEXT,
)
_SEQUENCED_EVENT_SCHEMA = StructType([StructField("seq", LONG), *_EVENT_SCHEMA])
_CSV_LINE_SCHEMA = struct(file_name=TEXT, line_no=LONG, line=TEXT)

REQUEST_FIELDS = struct(
    age=DOUBLE,
    gender=TEXT,
    signup_method=TEXT,
    device_type=TEXT,
    total_actions=LONG,
    total_time=DOUBLE,
)
RANKING_TYPE = ArrayType(struct(country=TEXT, probability=DOUBLE))

TRAIN_USERS = TableSpec(
    "train_users",
    _LABELLED_ACCOUNT_SCHEMA,
    _get_columns_except(_LABELLED_ACCOUNT_SCHEMA, "id", "age", "gender"),
)
TEST_USERS = TableSpec("test_users", _ACCOUNT_SCHEMA, TRAIN_USERS.optional)
SESSION_EVENTS = TableSpec(
    "session_events",
    _SEQUENCED_EVENT_SCHEMA,
    _get_columns_except(_EVENT_SCHEMA, "user_id", "action"),
)

# The same records as raw CSV files, where line order takes the place of the seq column.
USER_FILES = TableSpec("users", _LABELLED_ACCOUNT_SCHEMA, TRAIN_USERS.optional)
SESSION_FILE_EVENTS = TableSpec("sessions", _EVENT_SCHEMA, SESSION_EVENTS.optional)
USER_CSV_LINES = TableSpec("user_csv_lines", _CSV_LINE_SCHEMA)
SESSION_CSV_LINES = TableSpec("session_csv_lines", _CSV_LINE_SCHEMA)

MODEL_SCORES = TableSpec(
    "model_scores", struct(user_id=TEXT, model=TEXT, probabilities=ArrayType(DOUBLE))
)
PREDICT_REQUESTS = TableSpec(
    "predict_requests",
    struct(
        request_id=LONG, received_at=TIME, ip_address=TEXT, user_agent=TEXT, body=TEXT
    ),
)
PREDICTION_LOG = TableSpec(
    "prediction_log",
    struct(
        log_id=TEXT,
        input=REQUEST_FIELDS,
        predictions=RANKING_TYPE,
        top1_country=TEXT,
        ip_address=TEXT,
        user_agent=TEXT,
        created_at=TIME,
        updated_at=TIME,
    ),
)
SERVING_MODEL = TableSpec(
    "serving_model",
    struct(
        leaf_id=LONG,
        tree_no=INT,
        country=TEXT,
        conditions=ArrayType(
            struct(field=TEXT, op=TEXT, threshold=DOUBLE, category=TEXT)
        ),
        leaf_value=DOUBLE,
    ),
)

COUNTRIES = TableSpec(
    "countries",
    struct(
        country_destination=TEXT,
        lat_destination=DOUBLE,
        lng_destination=DOUBLE,
        distance_km=DOUBLE,
        destination_km2=DOUBLE,
        destination_language=TEXT,
        language_levenshtein_distance=DOUBLE,
    ),
)
AGE_GENDER_BUCKETS = TableSpec(
    "age_gender_buckets",
    struct(
        age_bucket=TEXT,
        country_destination=TEXT,
        gender=TEXT,
        population_in_thousands=DOUBLE,
        year=DOUBLE,
    ),
)
CATEGORY_GROUPS = TableSpec(
    "category_groups", struct(column_name=TEXT, category=TEXT, group_name=TEXT)
)
