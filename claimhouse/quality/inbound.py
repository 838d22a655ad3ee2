"""Data quality checks on raw JSON: file-level checks before loading and field-level checks per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    explode,
    from_json,
    inline,
    isnotnull,
    lit,
    map_contains_key,
    map_keys,
    nullif,
    octet_length,
    posexplode,
    sha2,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructType

from claimhouse.functions.amounts import total
from claimhouse.functions.json_text import (
    STRICT,
    blank_strings,
    is_blank,
    is_one_object,
    objects_in_document,
    objects_in_lines,
    opens_array,
)
from claimhouse.operators.bronze import flatten, hash_identifiers
from claimhouse.operators.skew import join_lookup
from claimhouse.schema import RECORD_SCHEMA, field_paths, struct_of
from claimhouse.sinks.partitioned import write_partitioned
from claimhouse.sources.json_records import parse_lines
from claimhouse.storage import materialise

STRUCT_FIELDS = [
    field.name for field in RECORD_SCHEMA if isinstance(field.dataType, StructType)
]
JSON_OBJECT_TYPE = MapType(StringType(), StringType())
NESTED_OBJECTS_SCHEMA = struct_of(**dict.fromkeys(STRUCT_FIELDS, JSON_OBJECT_TYPE))


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's ``layout``, record count, size and the earlier file it duplicates, if any.

    The layout is 'blank', 'array', 'object', 'lines' (one object per line) or 'broken'. File contents are read once;
    duplicates are then detected by digest.
    """
    content = col("content")
    document_record_count = col("in_document")
    layout = (
        when(
            document_record_count.isNotNull(),
            when(opens_array(content), "array").otherwise("object"),
        )
        .when(is_blank(content), "blank")
        .when(col("record_count").isNotNull(), "lines")
        .otherwise("broken")
    )
    summaries = materialise(
        files.withColumn("in_document", objects_in_document(content))
        .withColumn(
            "record_count",
            coalesce(document_record_count, objects_in_lines(content)).cast("long"),
        )
        .withColumns(
            {"layout": layout, "size_bytes": octet_length(content).cast("long")}
        )
        .withColumn("digest", sha2(content, 256))
        .drop("content", "in_document")
    )
    earliest_file = F.min(struct("landed_at", "file_name")).alias("original")
    originals = summaries.groupBy("digest").agg(earliest_file, count("*").alias("sent"))
    copy_of = nullif("original.file_name", "file_name").alias("copy_of")
    return join_lookup(summaries, originals, ["digest"], rows_per_key="sent").select(
        "file_name", "layout", "record_count", "size_bytes", copy_of
    )


def ingest_lines(lines: DataFrame, output_dir: str, salt: str = "") -> DataFrame:
    """Write all lines in one pass, partitioned by status, and return the written rows.

    ``status=clean`` and ``status=partial`` hold flattened records with hashed identifiers. ``status=rejected`` is the
    quarantine; its rows retain the raw text and need the same protection as the inbound data.
    """
    return write_partitioned(
        hash_identifiers(flatten(parse_lines(lines)), salt=salt), output_dir, "status"
    )


def audit_fields(lines: DataFrame) -> DataFrame:
    """Count the well-formed lines in which each schema field is missing, null, of the wrong type or valid.

    Permissive parsing cannot distinguish the first three, so each line is also parsed with an untyped schema.
    """
    untyped = from_json(
        blank_strings(col("body")), _with_string_leaves(RECORD_SCHEMA), STRICT
    )
    parsed = _parse_json_objects(
        lines,
        untyped.alias("sent"),
        typed=RECORD_SCHEMA,
        top=JSON_OBJECT_TYPE,
        nested=NESTED_OBJECTS_SCHEMA,
    )
    paths = field_paths(RECORD_SCHEMA)
    null_flags, type_flags = (
        array(*map(check, paths, paths.values()))
        for check in (_is_json_null, _has_declared_type)
    )
    # There are few distinct flag patterns, so aggregate by pattern before exploding to one row per field.
    patterns = (
        parsed.select(null_flags.alias("is_null"), type_flags.alias("fits"))
        .groupBy("is_null", "fits")
        .count()
    )
    field_counts = patterns.select(
        posexplode(arrays_zip("is_null", "fits")).alias("place", "field"), "count"
    )
    field_indices = lines.sparkSession.range(0, len(paths), 1, 1).select(
        col("id").cast("int").alias("place")
    )
    is_null = col("field.is_null")
    is_valid = col("field.fits")
    statuses = {
        "missing": is_null.isNull(),
        "null": is_null,
        "wrong_type": ~is_null & ~is_valid,
        "valid": is_valid,
    }
    return (
        field_counts.unionByName(field_indices, allowMissingColumns=True)
        .groupBy(lit(list(paths))[col("place")].alias("field_path"))
        .agg(
            *[
                total(when(condition, col("count"))).alias(f"{name}_count")
                for name, condition in statuses.items()
            ]
        )
    )


def unknown_fields(lines: DataFrame) -> DataFrame:
    """Return the JSON keys that are not in the schema, with line counts and first and last seen timestamps."""
    objects = _parse_json_objects(
        lines, top=JSON_OBJECT_TYPE, nested=NESTED_OBJECTS_SCHEMA
    )
    undeclared = [_undeclared_keys(map_keys("top"), RECORD_SCHEMA, "")]
    undeclared += [
        _undeclared_keys(
            map_keys(f"nested.{name}"), RECORD_SCHEMA[name].dataType, f"{name}."
        )
        for name in STRUCT_FIELDS
    ]
    return (
        objects.select(
            explode(array_distinct(concat(*undeclared))).alias("field_path"),
            "received_at",
        )
        .groupBy("field_path")
        .agg(
            count("*").alias("line_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _parse_json_objects(
    lines: DataFrame, *extra_columns: Column, **schemas: DataType
) -> DataFrame:
    """Parse the lines that hold a single JSON object into one column per schema, plus ``extra_columns``.

    The parsed columns are emitted by a generator; with a plain projection, Spark would reparse on every reference.
    """
    body = col("body")
    parsed = struct(
        *extra_columns,
        *[
            from_json(body, schema, STRICT).alias(name)
            for name, schema in schemas.items()
        ],
    )
    return lines.select("received_at", inline(when(is_one_object(body), array(parsed))))


def _with_string_leaves(kind: DataType) -> DataType:
    """Replace each leaf type with a string, which accepts any JSON value, preserving the struct nesting."""
    if isinstance(kind, StructType):
        return struct_of(
            **{field.name: _with_string_leaves(field.dataType) for field in kind}
        )
    return StringType()


def _is_json_null(path: str, kind: DataType) -> Column:
    """Return whether the field's value is JSON null, or null if the field is missing."""
    parent, _, key = path.rpartition(".")
    value = col("top")[key] if isinstance(kind, StructType) else col(f"sent.{path}")
    return when(
        map_contains_key(f"nested.{parent}" if parent else "top", key), value.isNull()
    )


def _has_declared_type(path: str, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        # String values were emptied before parsing; any other JSON value yields non-empty text.
        return col(f"sent.{path}").eqNullSafe("")
    return isnotnull(f"typed.{path}")


def _undeclared_keys(keys: Column, schema: StructType, prefix: str) -> Column:
    extra_keys = array_except(coalesce(keys, array()), lit(schema.names))
    return transform(extra_keys, lambda key: concat(lit(prefix), key))
