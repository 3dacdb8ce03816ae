"""Reports that inspect the contents of pending files before they are loaded.

Most of these reports take the chunks of claimed files (see `wharfline.sources.bodies`) and read them
once. Every feed must be valid, that is, have no `settings_problem`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, when
from pyspark.sql.types import AtomicType, StructType

from wharfline.functions.delimited import (
    column_names,
    pad_or_truncate_fields,
    split_raw_fields,
    split_fields,
    unquote_field,
)
from wharfline.functions.json_lines import (
    CORRUPT_RECORD,
    parse_valid_records,
    extract_typed_field,
    with_parsed_objects,
)
from wharfline.functions.sql import aggregate, with_columns, string_literals, quoted
from wharfline.functions.text import has_content
from wharfline.functions.values import (
    is_losslessly_castable,
    narrowest_type,
    infer_type_flag,
)
from wharfline.model import LINEAGE_SCHEMA, TEXT, columns, get_payload_schema
from wharfline.operators.keys import deduplicate_by_key, join_skewed
from wharfline.operators.ordering import with_adjacent_rows
from wharfline.runtime import (
    materialize,
    materialize_and_count,
    create_small_dataframe,
    union_all,
)
from wharfline.sources.bodies import explode_lines

# Number of JSON nesting levels flattened per pass.
_LEVELS_PER_PASS = 3
_IS_CSV = "file_format = 'CSV'"
_IS_JSON = "file_format = 'JSON'"


def count_records(chunks: DataFrame) -> DataFrame:
    """Return each file's number of `records` and its `state`: OK, EMPTY or UNREADABLE."""
    records_per_line = f"""
        CASE WHEN line IS NULL THEN coalesce(parquet_records, 0)
             WHEN {_IS_CSV} THEN int(NOT (is_first AND header_flag))
             ELSE coalesce(array_size(objects), 1) END"""
    counts = aggregate(
        with_parsed_objects(explode_lines(chunks, keep_empty=True), _IS_JSON),
        [
            "file_path",
            "config_id",
            "file_format",
            "parquet_records IS NOT NULL AS is_parquet",
        ],
        records=f"sum({records_per_line})",
        corrupt=f"count_if({_IS_JSON} AND line IS NOT NULL AND objects IS NULL)",
    )
    state = """
        CASE WHEN is_parquet != (file_format = 'PARQUET') THEN 'UNREADABLE'
             WHEN records = 0 THEN 'EMPTY'
             WHEN records = corrupt THEN 'UNREADABLE'
             ELSE 'OK' END"""
    classified = with_columns(
        counts, records=f"if({state} = 'UNREADABLE', NULL, records)", state=state
    )
    return classified.drop("is_parquet", "corrupt")


def csv_records(chunks: DataFrame) -> DataFrame:
    """Parse each delimited record into string `field_values`, padded or truncated to match its `column_names`."""
    records = with_columns(
        _get_record_lines(chunks.filter(_IS_CSV)),
        fields=split_fields("line", "delimiter"),
    )
    values = "transform(column_names, (name, i) -> if(get(fields, i) != '', get(fields, i), NULL)) AS field_values"
    return records.selectExpr("config_id", "file_path", "column_names", values)


def csv_schemas(chunks: DataFrame) -> DataFrame:
    """Infer the type and count the nulls of each column of each delimited file, without sampling."""
    column_stats = aggregate(
        _explode_csv_cells(chunks),
        ["file_path", "position + 1 AS column_no", "column_name"],
        kinds=f"bit_or({infer_type_flag('text')}) FILTER (WHERE infer_schema_flag AND text != '')",
        null_count="count_if(text = '')",
    )
    column_type = f"{narrowest_type('kinds')} AS column_type"
    return column_stats.selectExpr(
        "file_path", "column_no", "column_name", column_type, "null_count"
    )


def json_schemas(chunks: DataFrame) -> DataFrame:
    """Return the path, inferred type and value count of each scalar field in each JSON file.

    Each pass flattens several levels of nesting. Values that are still nested go through another pass.
    """
    is_nested = "kind IN ('OBJECT', 'ARRAY')"
    kind = "if(shape IN ('OBJECT<>', 'ARRAY<VOID>'), 'VOID', substring_index(substring_index(shape, '<', 1), '(', 1))"
    nodes = _parse_json_records(chunks).selectExpr(
        "file_path", "'' AS path", "record AS node"
    )
    pass_results = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _flatten_one_level(nodes)
        nodes = nodes.selectExpr(
            "*", "schema_of_variant(node) AS shape", f"{kind} AS kind"
        ).drop("shape")
        type_counts, nested_count = materialize_and_count(
            nodes.groupBy("file_path", "path", "kind").count(), is_nested
        )
        pass_results.append(type_counts)
        if not nested_count:
            break
        nodes = materialize(nodes.filter(is_nested))
    field_type = """
        CASE WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
             WHEN bool_and(kind IN ('BIGINT', 'DECIMAL', 'DOUBLE')) THEN 'double'
             WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
             ELSE 'string' END"""
    scalars = with_columns(
        union_all(pass_results).filter(f"NOT {is_nested} AND kind != 'VOID'"),
        field_path="substr(path, 2)",
    )
    return aggregate(
        scalars,
        ["file_path", "field_path"],
        field_type=field_type,
        value_count="sum(count)",
    )


def find_malformed_lines(chunks: DataFrame) -> DataFrame:
    """Find CSV lines with the wrong field count and corrupt JSON lines, which permissive parsing loads silently."""
    field_count_diff = (
        f"size({split_raw_fields('line', 'delimiter')}) - size(column_names)"
    )
    problem = f"""
        CASE WHEN {_IS_CSV} THEN array('TOO_FEW_FIELDS', NULL, 'TOO_MANY_FIELDS')[int(sign({field_count_diff})) + 1]
             WHEN objects IS NULL THEN 'CORRUPT_JSON' END"""
    # The generator blocks predicate pushdown, which would parse every line a second time.
    classified = with_parsed_objects(_get_record_lines(chunks), _IS_JSON).selectExpr(
        "file_path",
        "line_no",
        "config_id",
        f"explode_outer(array({problem})) AS problem",
        "line",
    )
    return classified.filter("problem IS NOT NULL")


def type_conflicts(
    chunks: DataFrame, target_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Find columns of delimited files with values that do not cast losslessly to the target type, with an example."""
    types = {
        column.dataType.simpleString(): column.dataType
        for schema in target_schemas.values()
        for column in schema
    }
    text = col("text")
    column_type = col("column_type")
    cast_checks = [
        when(column_type == name, is_losslessly_castable(text, data_type))
        for name, data_type in types.items()
        if isinstance(data_type, AtomicType)
    ]
    cells = with_columns(
        _explode_csv_cells(chunks.filter(col("target_table").isin(*target_schemas))),
        column_name="lower(column_name)",
    )
    typed_cells = cells.join(
        broadcast(_get_target_columns(chunks.sparkSession, target_schemas)),
        ["target_table", "column_name"],
    )
    return aggregate(
        typed_cells.filter("text != ''").filter(
            ~coalesce(*cast_checks, column_type == "void")
        ),
        ["file_path", "column_name", "config_id", "column_type"],
        misfits="count(*)",
        example="min(text)",
    )


def detect_schema_changes(
    chunks: DataFrame, target_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Report, per target and column, whether the column is new and how many text files contain or lack it."""
    file_key = ["target_table", "file_path"]
    column_key = ["target_table", "column_name"]
    names_expr = f"""
        CASE WHEN {_IS_CSV} THEN column_names
             WHEN objects IS NULL THEN array('{CORRUPT_RECORD}')
             ELSE array_distinct(flatten(transform(objects, o -> map_keys(CAST(o AS map<string, variant>))))) END"""
    line_schemas = with_parsed_objects(_get_record_lines(chunks), _IS_JSON).selectExpr(
        *file_key,
        f"{names_expr} AS column_names",
        f"{_IS_CSV} OR array_size(objects) > 0 AS has_sound_record",
    )
    line_schemas = materialize(line_schemas.distinct())

    readable_files = (
        line_schemas.filter("has_sound_record").select(*file_key).distinct()
    )
    file_columns = (
        line_schemas.join(readable_files, file_key, "left_semi")
        .selectExpr(
            *file_key,
            "explode(transform(column_names, name -> lower(name))) AS column_name",
        )
        .filter(f"column_name NOT IN ({string_literals(LINEAGE_SCHEMA.names)})")
    )
    source_columns = aggregate(
        file_columns,
        column_key,
        files="count(DISTINCT file_path)",
        first_file="min(file_path)",
    )
    all_columns = source_columns.join(
        _get_target_columns(chunks.sparkSession, target_schemas),
        column_key,
        "full_outer",
    )
    file_counts = aggregate(readable_files, ["target_table"], all_files="count(*)")
    return join_skewed(all_columns, file_counts, ["target_table"], "inner").selectExpr(
        *column_key,
        "column_type IS NULL AS is_new",
        "zeroifnull(files) AS files_with",
        "all_files - zeroifnull(files) AS files_without",
        "first_file",
    )


def detect_header_drift(chunks: DataFrame) -> DataFrame:
    """Find files whose header adds, drops or reorders columns compared with their feed's previous file."""
    order_by = ["modified_at", "file_path"]
    header = split_fields("lower(first_line)", "delimiter")
    header_chunks = chunks.filter(
        f"{_IS_CSV} AND header_flag AND lines_before = 0 AND first_line IS NOT NULL"
    )
    headers = header_chunks.selectExpr("config_id", *order_by, f"{header} AS header")
    drifted = with_adjacent_rows(headers, ["config_id"], order_by).filter(
        "header != previous.header"
    )
    return drifted.selectExpr(
        "file_path",
        "config_id",
        "previous.file_path AS previous_path",
        "sort_array(array_except(header, previous.header)) AS added",
        "sort_array(array_except(previous.header, header)) AS dropped",
        "array_intersect(header, previous.header) != array_intersect(previous.header, header) AS reordered",
    )


def find_duplicate_files(landing_files: DataFrame, moved_files: DataFrame) -> DataFrame:
    """Find text files in the landing folders whose entire content first arrived under another path.

    Contents are compared by their SHA-256, so only digests are shuffled, and each duplicate is joined to
    the first file of its group rather than to every other duplicate.
    """
    files = union_all(
        [
            with_columns(landing_files, is_waiting="true"),
            with_columns(moved_files, is_waiting="false"),
        ]
    )
    text_files = files.filter(f"parquet_rows IS NULL AND {has_content('content')}")
    arrival = "struct(modified_at, is_waiting, file_path) AS arrival"
    digests = materialize(
        text_files.selectExpr("sha2(content, 256) AS digest", arrival)
    )
    groups = aggregate(
        digests, ["digest"], original="min(arrival)", copies="count(*)"
    ).filter("copies > 1")
    duplicates = join_skewed(
        digests.filter("arrival.is_waiting"), groups, ["digest"], "inner"
    ).filter("arrival != original")
    return duplicates.selectExpr(
        "arrival.file_path",
        "original.file_path AS original_path",
        "NOT original.is_waiting AS original_moved",
        "copies",
    )


def diff_snapshots(chunks: DataFrame, baseline: DataFrame, key: str) -> DataFrame:
    """Compare each full JSON snapshot with the previous one, starting from the `baseline` rows.

    Only the columns of `baseline` are compared. Returns one row per file and changed key, with its
    `change_type` and its `old` and `new` values as structs.
    """
    fields = {
        column.name: extract_typed_field("record", column.name, column.dataType)
        for column in baseline.schema
    }
    file_key = ["config_id", "source_file", "file_path"]
    records = materialize(
        with_columns(_parse_json_records(chunks), **fields).select(*file_key, *fields)
    )
    # The baseline acts as the first snapshot, identified by an empty file path.
    snapshot_pairs = with_adjacent_rows(
        records.select(*file_key).distinct(), [], file_key
    )
    snapshot_pairs = snapshot_pairs.selectExpr(
        "file_path AS replaced_by", "coalesce(previous.file_path, '') AS file_path"
    )
    snapshots = union_all(
        [
            records.drop("config_id", "source_file"),
            with_columns(baseline, file_path="''"),
        ]
    )
    snapshots = deduplicate_by_key(
        snapshots.filter(f"{quoted(key)} IS NOT NULL"), ["file_path", key]
    )
    values = f"struct({', '.join(quoted(name) for name in fields if name != key)})"
    new = snapshots.filter("file_path != ''").selectExpr(
        "file_path", quoted(key), f"{values} AS new"
    )
    old = snapshots.join(snapshot_pairs, "file_path").selectExpr(
        "replaced_by AS file_path", quoted(key), f"{values} AS old"
    )
    changed = new.join(old, ["file_path", key], "full_outer").filter(
        "new IS DISTINCT FROM old"
    )
    change_type = "CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END"
    return with_columns(changed, change_type=change_type)


def _get_record_lines(chunks: DataFrame) -> DataFrame:
    """Return the data lines of text files, excluding headers, with `column_names` set for delimited files."""
    names_expr = (
        f"if({_IS_CSV}, {column_names('first_line', 'delimiter', 'header_flag')}, NULL)"
    )
    text_chunks = with_columns(
        chunks.filter(f"{_IS_CSV} OR {_IS_JSON}"), column_names=names_expr
    )
    return explode_lines(text_chunks).filter(
        f"NOT ({_IS_CSV} AND is_first AND header_flag)"
    )


def _explode_csv_cells(chunks: DataFrame) -> DataFrame:
    """Explode each CSV record into one row per column, with its `position`, `column_name` and `text`."""
    fields = pad_or_truncate_fields(
        split_raw_fields("line", "delimiter"), "size(column_names)"
    )
    cells = _get_record_lines(chunks.filter(_IS_CSV)).selectExpr(
        "*", f"posexplode_outer({fields}) AS (position, field)"
    )
    return with_columns(
        cells, column_name="get(column_names, position)", text=unquote_field("field")
    )


def _parse_json_records(chunks: DataFrame) -> DataFrame:
    return parse_valid_records(explode_lines(chunks.filter(_IS_JSON)))


def _get_target_columns(
    spark: SparkSession, target_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return one row per payload column of the given schemas."""
    rows = [
        (target, column.name.lower(), column.dataType.simpleString())
        for target, schema in target_schemas.items()
        for column in get_payload_schema(schema)
    ]
    return create_small_dataframe(
        spark, rows, columns(target_table=TEXT, column_name=TEXT, column_type=TEXT)
    )


def _flatten_one_level(nodes: DataFrame) -> DataFrame:
    """Explode each object or array into its children. Scalars and empty containers are left unchanged."""
    children = nodes.lateralJoin(
        nodes.sparkSession.tvf.variant_explode_outer(col("node").outer())
    )
    path_segment = "CASE WHEN key IS NOT NULL THEN concat('.', key) WHEN pos IS NOT NULL THEN '[]' ELSE '' END"
    return children.selectExpr(
        "file_path",
        f"concat(path, {path_segment}) AS path",
        "coalesce(value, node) AS node",
    )
