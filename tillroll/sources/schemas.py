"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID_TYPE = LongType()
_TEXT_TYPE = StringType()
_AMOUNT_TYPE = DecimalType(12, 2)
_TIMESTAMP_TYPE = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_INVOICE_FIELDS = dict(
    invoice_id=_ID_TYPE,
    customer_id=_ID_TYPE,
    invoice_date=_TIMESTAMP_TYPE,
    billing_country=_TEXT_TYPE,
    billing_state=_TEXT_TYPE,
    billing_city=_TEXT_TYPE,
    total=_AMOUNT_TYPE,
    payment_method=_TEXT_TYPE,
)

# Tables from the store's operational database.
STORE_SCHEMAS = {
    "store_customer": _build_schema(
        customer_id=_ID_TYPE,
        first_name=_TEXT_TYPE,
        last_name=_TEXT_TYPE,
        country=_TEXT_TYPE,
    ),
    "invoice": _build_schema(**_INVOICE_FIELDS),
    "invoice_line": _build_schema(
        invoice_id=_ID_TYPE,
        track_id=_ID_TYPE,
        unit_price=_AMOUNT_TYPE,
        quantity=IntegerType(),
    ),
    "track": _build_schema(
        track_id=_ID_TYPE, name=_TEXT_TYPE, album_id=_ID_TYPE, genre_id=_ID_TYPE
    ),
    "album": _build_schema(album_id=_ID_TYPE, title=_TEXT_TYPE, artist_id=_ID_TYPE),
    "artist": _build_schema(artist_id=_ID_TYPE, name=_TEXT_TYPE),
    "genre": _build_schema(genre_id=_ID_TYPE, name=_TEXT_TYPE),
    "playlist": _build_schema(playlist_id=_ID_TYPE, name=_TEXT_TYPE),
}

# Change logs and reference data from external sources.
FEED_SCHEMAS = {
    "invoice_feed": _build_schema(
        change_id=_ID_TYPE,
        committed_at=_TIMESTAMP_TYPE,
        change_type=_TEXT_TYPE,
        **_INVOICE_FIELDS,
    ),
    "profile_update": _build_schema(
        update_id=_ID_TYPE,
        customer_id=_ID_TYPE,
        updated_at=_TIMESTAMP_TYPE,
        first_name=_TEXT_TYPE,
        last_name=_TEXT_TYPE,
        country=_TEXT_TYPE,
        birth_date=DateType(),
        gender=_TEXT_TYPE,
    ),
    "album_release": _build_schema(
        notice_id=_ID_TYPE,
        album_id=_ID_TYPE,
        sent_at=_TIMESTAMP_TYPE,
        label_name=_TEXT_TYPE,
        year_text=_TEXT_TYPE,
    ),
    "market": _build_schema(
        country=_TEXT_TYPE,
        region_name=_TEXT_TYPE,
        population=LongType(),
        income_per_head=_AMOUNT_TYPE,
    ),
}

SCHEMAS = STORE_SCHEMAS | FEED_SCHEMAS

# Each type can be cast losslessly to any later type in its chain.
_TYPE_WIDENING_CHAINS = (
    [ByteType(), ShortType(), IntegerType(), LongType()],
    [DateType(), _TIMESTAMP_TYPE],
)


class SchemaError(ValueError):
    """An input table is missing or does not match its declared schema."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select, rename and cast columns to match the declared schema of ``table``.

    Column names are matched case-insensitively and narrower types are widened. Raises
    :class:`SchemaError` if a column is missing or cannot be cast losslessly.
    """
    if df.schema == SCHEMAS[table]:
        return df
    fields_by_name = {field.name.lower(): field for field in df.schema}
    columns = []
    for expected in SCHEMAS[table]:
        field = fields_by_name.get(expected.name)
        if field is None:
            raise SchemaError(f"table {table} has no column {expected.name}")
        if not _can_widen_to(field.dataType, expected.dataType):
            raise SchemaError(
                f"column {table}.{expected.name} is {field.dataType.simpleString()}, "
                f"which is incompatible with {expected.dataType.simpleString()}"
            )
        columns.append(col(field.name).cast(expected.dataType).alias(expected.name))
    return df.select(columns)


def _can_widen_to(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= expected.precision - expected.scale
        )
        return integer_digits_fit and actual.scale <= expected.scale
    return actual == expected or any(
        expected in chain and actual in chain[: chain.index(expected)]
        for chain in _TYPE_WIDENING_CHAINS
    )
