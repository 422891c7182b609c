"""Schemas and keys for all tables. Schemas are always explicit, never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return `schema` with `fields` appended, overriding the type of any that already exist."""
    return build_schema(**{field.name: field.dataType for field in schema} | fields)


_EDIT_FIELDS = {
    "user": TEXT,
    "uid": BIGINT,
    "version": TEXT,
    "changeset": BIGINT,
    "timestamp": TEXT,
}
_TAG_ROW = build_schema(id=BIGINT, key=TEXT, value=TEXT, type=TEXT)

# The five map tables. CSV exports use the same column order.
TABLES = {
    "node": build_schema(id=BIGINT, lat=DOUBLE, lon=DOUBLE, **_EDIT_FIELDS),
    "node_tags": _TAG_ROW,
    "way": build_schema(id=BIGINT, **_EDIT_FIELDS),
    "way_nodes": build_schema(id=BIGINT, node_id=BIGINT, position=INT),
    "way_tags": _TAG_ROW,
}

# Column types across all five tables. Columns with the same name always have the same type.
COLUMN_TYPES = {
    field.name: field.dataType for schema in TABLES.values() for field in schema
}

# Tables whose `id` is a primary key. Each is named after the kind of element it holds.
PARENT_TABLES = ("node", "way")

# Maps each child table to the parent table that its `id` references.
CHILD_TABLES = {"node_tags": "node", "way_nodes": "way", "way_tags": "way"}

# (child table, child column, parent table). Foreign keys are audited but never enforced.
FOREIGN_KEYS = (
    ("node_tags", "id", "node"),
    ("way_nodes", "id", "way"),
    ("way_nodes", "node_id", "node"),
    ("way_tags", "id", "way"),
)

# A raw node, way or relation with unvalidated string values. `seq` defines the delivery order.
ELEMENT = build_schema(
    seq=BIGINT,
    kind=TEXT,
    **dict.fromkeys(TABLES["node"].names, TEXT),
    tags=ArrayType(build_schema(k=TEXT, v=TEXT)),
    nds=ArrayType(TEXT),
    members=ArrayType(build_schema(type=TEXT, ref=TEXT, role=TEXT)),
)

# A raw element with its arrival timestamp.
DELIVERY = extend_schema(ELEMENT, received_at=TimestampType())

# A change feed record: a delivery with a deletion flag.
CHANGE = extend_schema(DELIVERY, deleted=BooleanType())

# An element with a numeric `id` and `version`, for comparing records of the same element.
VERSIONED_ELEMENT = extend_schema(ELEMENT, id=BIGINT, version=BIGINT)

# Input rejected by a job. `location` is the byte offset in the file at `path`, or the delivery
# number for non-file input; it is null if the whole file was rejected.
REJECT = build_schema(
    path=TEXT, location=BIGINT, kind=TEXT, id=TEXT, reason=TEXT, detail=TEXT
)
