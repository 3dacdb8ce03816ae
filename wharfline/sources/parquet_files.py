"""Read Parquet files. Row counts and schemas come from the footers, so rows are read only once.

Spark's reader resolves columns by name, fills in missing ones and widens numeric types, so most files are
read straight into the target types in one scan. Only files with incompatible types need separate scans.
Large numbers of small files are delegated to `small_parquet`, which returns the same rows.

Spark has no type for nanosecond timestamps, which pandas writes by default. They are read as integers and
stored in microseconds; a file fails if that would lose precision.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    struct,
    timestamp_micros,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import from_arrow_type

from wharfline.functions.sql import string_literals, quoted
from wharfline.functions.values import MAX_EXACT_DOUBLE_INT
from wharfline.operators import schemas
from wharfline.sources.leaves import build_leaf_column, build_leaf_entry
from wharfline.sources.scans import (
    DirectReader,
    FileGroup,
    read_direct_or_scan,
    scan_files,
)
from wharfline.sources.small_parquet import read_rows_direct, supports_direct_read

# Up to this many files, listing them is cheaper than running the jobs that distribute them across tasks.
DIRECT_READ_FILE_THRESHOLD = 500
# Files larger than this are worth splitting.
SMALL_FILE_BYTES = 8 << 20

# Fetching a file takes about as long as decoding this many bytes.
_DIRECT_READ_OPEN_COST_BYTES = 16 << 10
# The magic bytes at the start and end of every Parquet file.
_MAGIC = b"PAR1"
# Spark types for unsigned integers, keyed by bit width.
_UNSIGNED_TO_SPARK_TYPE = {
    8: ShortType(),
    16: IntegerType(),
    32: LongType(),
    64: DecimalType(20, 0),
}
_IS_NANOSECOND_LEAF = """leaf.is_long AND leaf.type RLIKE '"timestamp(_ntz)?"]$'"""


def is_parquet(file: pa.NativeFile) -> bool:
    """Detect Parquet by its magic bytes, regardless of file name. A truncated file is recognized by its first page header."""
    magic_length = len(_MAGIC)
    if file.size() <= 2 * magic_length or file.read_at(magic_length, 0) != _MAGIC:
        return False
    return (
        file.read_at(magic_length, file.size() - magic_length) == _MAGIC
        or file.read_at(1, magic_length) == b"\x15"
    )


def read_footer(file: pa.NativeFile) -> tuple[int, list[dict], bool]:
    """Return the row count, the leaf entries with their Spark types, and the result of `supports_direct_read`."""
    parquet = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
    schema = _get_spark_schema(parquet)
    schemas.check_duplicate_field_names(schema)
    entries = []
    arrow_type = pa.struct(parquet.schema_arrow)
    for path, leaf in schemas.iter_leaves(schema):
        if in_nanoseconds := _is_nanosecond_timestamp(arrow_type, path):
            _validate_microsecond_precision(parquet, path)
        is_long = (
            in_nanoseconds
            or leaf == LongType()
            and _may_exceed_double_precision(parquet.metadata, path[0])
        )
        entries.append(build_leaf_entry(path, leaf, is_long))
    return parquet.metadata.num_rows, entries, supports_direct_read(parquet)


def validate_pages(file: pa.NativeFile) -> None:
    """Raise an error if any page cannot be decoded."""
    for _ in pq.ParquetFile(file, page_checksum_verification=True).iter_batches(
        use_threads=False
    ):
        pass


def read(
    files: DataFrame,
    file_count: int,
    carried: Sequence[str],
    mappings: Sequence[schemas.ColumnMapping],
) -> list[DataFrame]:
    """Read the mapped columns of every row in the files."""
    target_schema = StructType(
        [StructField(mapping.name, mapping.type) for mapping in mappings]
    )
    incompatible_leaves = [
        "{name}{type}".format(**build_leaf_entry(path, leaf))
        for mapping in mappings
        for path, leaf in schemas.iter_leaves(StructType(list(mapping.sources)))
        if not schemas.is_readable_as(
            schemas.build_nested_type(path, _to_physical_type(leaf)), target_schema
        )
    ]
    is_incompatible = (
        f"concat(leaf.name, leaf.type) IN ({string_literals(incompatible_leaves)})"
        if incompatible_leaves
        else "false"
    )
    layout_sql = f"to_json(sort_array(filter(columns, leaf -> {is_incompatible} OR {_IS_NANOSECOND_LEAF})))"
    aliases = [mapping.alias for mapping in mappings]

    def load_and_cast(
        group_layout: str, load: Callable[[StructType], DataFrame]
    ) -> DataFrame:
        entries = json.loads(group_layout)
        logical_schema = _overlay_leaf_types(target_schema, entries, _to_physical_type)
        read_schema = _overlay_leaf_types(
            logical_schema,
            [entry for entry in entries if entry["is_long"]],
            lambda leaf: LongType(),
        )
        values = []
        for read_field, logical_field, mapping in zip(
            read_schema, logical_schema, mappings
        ):
            value = _convert_nanos_to_timestamps(
                col(mapping.alias), read_field.dataType, logical_field.dataType
            )
            values.append(
                schemas.cast_column(value, logical_field.dataType, mapping.type).alias(
                    mapping.alias
                )
            )
        return load(read_schema[: len(mappings)]).select(*values, *carried)

    def read_group(group: FileGroup) -> DataFrame:
        def load(read_schema: StructType) -> DataFrame:
            reader = group.spark.read.format("parquet").option(
                "parquet.page.verify-checksum.enabled", True
            )
            values = [
                col(quoted(name)).alias(alias)
                for name, alias in zip(read_schema.names, aliases)
            ]
            return group.load(reader.schema(read_schema), values, carried)

        return load_and_cast(group.greatest("layout"), load)

    def read_group_direct(group_files: DataFrame, group: Row) -> DataFrame:
        return load_and_cast(
            group.layout,
            lambda read_schema: read_rows_direct(
                group_files, read_schema, aliases, carried
            ),
        )

    if file_count <= DIRECT_READ_FILE_THRESHOLD:
        return scan_files(files, file_count, carried, layout_sql, read_group)
    direct_reader = DirectReader(
        f"is_plain AND size_bytes <= {SMALL_FILE_BYTES}",
        _DIRECT_READ_OPEN_COST_BYTES,
        read_group_direct,
    )
    return read_direct_or_scan(files, carried, layout_sql, read_group, direct_reader)


def _overlay_leaf_types(
    schema: StructType,
    entries: list[dict],
    convert_type: Callable[[DataType], DataType],
) -> StructType:
    leaf_schemas = [
        StructType([build_leaf_column(entry["name"], entry["type"])])
        for entry in entries
    ]
    return schemas.overlay_type(
        schema,
        [schemas.map_leaves(leaf_schema, convert_type) for leaf_schema in leaf_schemas],
    )


def _convert_nanos_to_timestamps(
    value: Column, read_type: DataType, logical_type: DataType
) -> Column:
    """Convert epoch nanoseconds to timestamps wherever the read type differs from the logical type."""
    if read_type.simpleString() == logical_type.simpleString():
        return value
    if isinstance(logical_type, StructType):
        fields = [
            _convert_nanos_to_timestamps(value[raw.name], raw.dataType, field.dataType)
            for raw, field in zip(read_type, logical_type)
        ]
        return when(
            value.isNotNull(), struct(*fields).cast(schemas.as_nullable(logical_type))
        )
    if isinstance(logical_type, ArrayType):
        return transform(
            value,
            lambda element: _convert_nanos_to_timestamps(
                element, read_type.elementType, logical_type.elementType
            ),
        )
    return timestamp_micros(call_function("div", value, lit(1000))).cast(logical_type)


def _is_nanosecond_timestamp(
    arrow_type: pa.DataType, path: Sequence[schemas.PathSegment]
) -> bool:
    for segment in path:
        arrow_type = (
            arrow_type.value_type if segment is None else arrow_type.field(segment).type
        )
    return pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns"


def _validate_microsecond_precision(
    parquet: pq.ParquetFile, path: Sequence[schemas.PathSegment]
) -> None:
    for batch in parquet.iter_batches(columns=[path[0]], use_threads=False):
        values = batch.to_struct_array()
        for segment in path:
            values = (
                values.flatten()
                if segment is None
                else pc.struct_field(values, [segment])
            )
        if (values.drop_null().view(pa.int64()).to_numpy() % 1000).any():
            raise ValueError(
                f"'{path[0]}' has a time finer than the microseconds that Spark can store"
            )


def _to_physical_type(leaf_type: DataType) -> DataType:
    """Map NullType to IntegerType, since Parquet stores untyped columns as all-null 32-bit integers."""
    return IntegerType() if leaf_type == NullType() else leaf_type


def _may_exceed_double_precision(footer: pq.FileMetaData, name: str) -> bool:
    """Check row group statistics for whether a column may contain integers that would lose precision as doubles."""
    column_indices = [
        index
        for index, column in enumerate(footer.schema)
        if f"{column.path}.".startswith(f"{name}.") and column.physical_type == "INT64"
    ]
    column_stats = (
        footer.row_group(group).column(i).statistics
        for group in range(footer.num_row_groups)
        for i in column_indices
    )
    return any(
        stats is None
        or stats.has_min_max
        and max(-stats.min_raw, stats.max_raw) > MAX_EXACT_DOUBLE_INT
        for stats in column_stats
    )


def _get_spark_schema(parquet: pq.ParquetFile) -> StructType:
    """Return the file's schema as Spark would read it. INT96 timestamps are instants despite having no time zone."""
    int96_paths = tuple(
        f"{column.path}."
        for column in parquet.schema
        if column.physical_type == "INT96"
    )
    fields = []
    for field in parquet.schema_arrow:
        is_instant = any(path.startswith(f"{field.name}.") for path in int96_paths)
        fields.append(StructField(field.name, _to_spark_type(field.type, is_instant)))
    return StructType(fields)


def _to_spark_type(arrow_type: pa.DataType, is_instant: bool) -> DataType:
    if pa.types.is_struct(arrow_type):
        return StructType(
            [
                StructField(field.name, _to_spark_type(field.type, is_instant))
                for field in arrow_type
            ]
        )
    if (
        pa.types.is_time(arrow_type)
        or pa.types.is_map(arrow_type)
        and "timestamp[ns" in str(arrow_type)
    ):
        raise ValueError(f"Spark has no type for {arrow_type}")
    if pa.types.is_map(arrow_type):
        return MapType(
            _to_spark_type(arrow_type.key_type, is_instant),
            _to_spark_type(arrow_type.item_type, is_instant),
        )
    if pa.types.is_nested(arrow_type):
        return ArrayType(_to_spark_type(arrow_type.value_type, is_instant))
    if pa.types.is_unsigned_integer(arrow_type):
        return _UNSIGNED_TO_SPARK_TYPE[arrow_type.bit_width]
    if pa.types.is_duration(arrow_type):
        return LongType()
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=not is_instant)
    except PySparkTypeError as error:
        raise ValueError(f"Spark has no type for {arrow_type}") from error
