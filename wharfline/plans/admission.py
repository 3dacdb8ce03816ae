"""Validate described files against their target tables and plan each target's schema evolution.

The files stay in a DataFrame throughout. Only their distinct leaf fields are collected to the driver, roughly
as many as the target schemas contain, and the result for each leaf is applied back as an expression.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, struct, when
from pyspark.sql.types import DoubleType, NullType, StructField, StructType

from wharfline.functions.sql import (
    aggregate,
    with_columns,
    literal,
    string_literals,
    map_lookup,
)
from wharfline.functions.values import is_losslessly_castable
from wharfline.model import (
    APPEND,
    CSV,
    JSON,
    LINEAGE_SCHEMA,
    LONG,
    OVERWRITE,
    PARQUET,
    TEXT,
    get_payload_schema,
)
from wharfline.operators import schemas
from wharfline.runtime import materialize_and_count, union_all
from wharfline.site import Site
from wharfline.sources import deliveries
from wharfline.sources.deliveries import FormatSummary
from wharfline.sources.leaves import build_leaf_column
from wharfline.sources.tables import PARTITION_COLUMNS, TABLE_ERRORS, Table

# Files are applied to their target in this order.
_LOAD_ORDER_EXPR = "struct(config_id, source_file, file_no)"
# Files that share these values are validated as a group. An exact type is the narrowest that fits the values.
_GROUP_COLUMNS = ("target_table", "load_type", "file_format", "is_exact")
_IS_EXACT_EXPR = "file_format = 'CSV' AND infer_schema_flag"
_COLUMN_ID_EXPR = f"md5(to_json(struct({', '.join(_GROUP_COLUMNS)}, found.name AS name, found.type AS type)))"


@dataclass(frozen=True)
class TypeRules:
    """Type handling options for a run, in addition to the rules in `operators.schemas`.

    Attributes:
        widen_declared: Widen declared columns instead of failing files, provided no stored value changes.
        same_kind: Fail a Parquet file that stores a declared column in a different type family, such as string
            for a decimal, even if its values would fit.
        text_columns: CSV columns to keep as strings, even if their values look numeric.
    """

    widen_declared: bool = False
    same_kind: bool = False
    text_columns: Collection[str] = ()


class _IncomingLeaf(NamedTuple):
    """A leaf field found in a group of a target's files, or the group as a whole if `column` is None."""

    id: str
    load_type: str
    file_format: str
    is_exact: bool
    files: int
    last_turn: tuple
    column: StructField | None
    is_long: bool


@dataclass
class TargetPlan:
    """The plan for writing one target's valid files.

    `stored` is the current payload schema, and `schema` is the payload schema after loading the APPEND files.
    If they could not be resolved, `error` holds the cause.
    """

    table: Table
    arrivals: list[_IncomingLeaf]
    rules: TypeRules
    stored: StructType = field(default_factory=StructType)
    schema: StructType = field(default_factory=StructType)
    error: Exception | None = None

    @property
    def last_overwrite(self) -> tuple | None:
        """The load order key of the last OVERWRITE file. Earlier files are superseded, so they are not written."""
        return max(
            (leaf.last_turn for leaf in self.arrivals if leaf.load_type == OVERWRITE),
            default=None,
        )

    def to_write(self) -> tuple[dict[str, FormatSummary], StructType]:
        """Return per-format summaries of the non-superseded files, and the payload schema to write them with."""
        if (overwrite_order := self.last_overwrite) is None:
            return _summarize_incoming(self.arrivals), self.schema
        retained_leaves = [
            leaf for leaf in self.arrivals if leaf.last_turn >= overwrite_order
        ]
        return _summarize_incoming(retained_leaves), _evolve_payload_schema(
            StructType(), retained_leaves, self.rules
        )

    def appends(self) -> list[_IncomingLeaf]:
        """Return the leaves of APPEND files, which must be compatible with the existing table."""
        return [leaf for leaf in self.arrivals if leaf.load_type == APPEND]

    def doubtful_part(self, leaf: _IncomingLeaf) -> StructType | None:
        """Return the subschema that a leaf's values must be checked against. Raises TypeConflictError on a conflict."""
        if leaf.column is None:
            return None
        if leaf.column.name.lower() in PARTITION_COLUMNS.names:
            raise schemas.TypeConflictError(
                f"Column '{leaf.column.name}' has a name that the target uses for itself."
            )
        if leaf.load_type == OVERWRITE:
            return None
        if self.rules.same_kind and leaf.file_format == PARQUET:
            _check_type_family(
                StructType(list(filter(schemas.is_declared, self.stored))), leaf.column
            )
        return schemas.doubtful_part(
            self.schema, StructType([leaf.column]), leaf.is_exact
        )


def validate_and_plan_writes(
    site: Site, described_files: DataFrame, rules: TypeRules
) -> tuple[DataFrame, list[TargetPlan]]:
    """Set `fault` on files incompatible with their target, add `is_superseded`, and plan each target's write.

    Types are compared first, and values are re-read only where that comparison is inconclusive. A rejected
    file must not affect the target schema, so the remaining files are revalidated without it.
    """
    files = with_columns(described_files, is_exact=_IS_EXACT_EXPR)
    completed_checks = set()
    while True:
        plans = _plan_targets(site, files.filter("fault IS NULL"), rules)
        conflicts, value_checks = _compare_types(plans)
        value_checks = dict(value_checks.items() - completed_checks)
        if conflicts:
            files = _reject_type_conflicts(files, conflicts)
            continue
        if value_checks:
            completed_checks |= value_checks.items()
            files, rejected_count = _reject_incompatible_values(
                files, plans, value_checks
            )
            if rejected_count:
                continue
        return with_columns(files, is_superseded=_superseded_condition(plans)), plans


def _plan_targets(site: Site, files: DataFrame, rules: TypeRules) -> list[TargetPlan]:
    plans = []
    for table_name, leaves in _collect_incoming_leaves(files).items():
        plan = TargetPlan(site.table(table_name), leaves, rules)
        try:
            plan.stored = get_payload_schema(plan.table.schema())
            plan.schema = _evolve_payload_schema(plan.stored, plan.appends(), rules)
            if lossy_paths := _find_lossy_integer_paths(plan):
                plan.schema = _evolve_payload_schema(
                    plan.stored, plan.appends(), rules, lossy_paths
                )
        except TABLE_ERRORS as error:
            plan.error = error
        plans.append(plan)
    return plans


def _collect_incoming_leaves(files: DataFrame) -> dict[str, list[_IncomingLeaf]]:
    """Collect each target's leaves, ordered as in the last OVERWRITE file, then as first seen in APPEND files."""
    payload = f"filter(columns, found -> lower(found.name) NOT IN ({string_literals(LINEAGE_SCHEMA.names)}))"
    explode_expr = f"posexplode(concat(array(NULL), {payload})) AS (i, found)"
    exploded_leaves = files.selectExpr(
        *_GROUP_COLUMNS, f"{_LOAD_ORDER_EXPR} AS turn", explode_expr
    )
    distinct_leaves = aggregate(
        exploded_leaves,
        [*_GROUP_COLUMNS, "found"],
        files="count(*)",
        last_turn="max(turn)",
        place="if(load_type = 'APPEND', min(struct(turn, i)), max(struct(turn, i)))",
    ).selectExpr("*", f"{_COLUMN_ID_EXPR} AS id", "found.is_long IS TRUE AS is_long")

    leaves_by_target = defaultdict(list)
    for row in sorted(
        distinct_leaves.collect(), key=lambda row: (row.load_type == APPEND, row.place)
    ):
        values = row.asDict() | {
            "column": row.found and build_leaf_column(row.found.name, row.found.type)
        }
        leaves_by_target[row.target_table].append(
            _IncomingLeaf(*(values[name] for name in _IncomingLeaf._fields))
        )
    return leaves_by_target


def _evolve_payload_schema(
    current_schema: StructType,
    leaves: Sequence[_IncomingLeaf],
    rules: TypeRules,
    long_paths: Sequence[tuple] = (),
) -> StructType:
    """Evolve the payload schema without altering incoming values or the long integers stored at `long_paths`.

    A table with declared types has not opted in to type inference, so its new CSV columns are strings.
    """
    fallback_type = (
        schemas.VARIANT if any(leaf.file_format == JSON for leaf in leaves) else TEXT
    )
    text_columns = {name.lower() for name in rules.text_columns}
    existing_names = {name.lower() for name in current_schema.names}
    is_declared = any(map(schemas.is_declared, current_schema))
    incoming_schemas, long_paths = [], list(long_paths)
    for leaf in leaves:
        if (column := leaf.column) is not None:
            name = column.name.lower()
            keep_as_text = leaf.file_format == CSV and (
                name in text_columns or is_declared and name not in existing_names
            )
            incoming_schemas.append(
                StructType([StructField(column.name, TEXT) if keep_as_text else column])
            )
            long_paths += [
                path
                for path, _ in schemas.iter_leaves(incoming_schemas[-1])
                if leaf.is_long
            ]
    schema = schemas.evolve_schema(
        current_schema, incoming_schemas, rules.widen_declared, fallback_type
    )
    overrides = [
        schemas.build_nested_type(path, fallback_type)
        for path in long_paths
        if schemas.get_type_at_path(schema, path) == DoubleType()
    ]
    return schemas.evolve_schema(
        current_schema,
        incoming_schemas + overrides,
        rules.widen_declared,
        fallback_type,
    )


def _find_lossy_integer_paths(plan: TargetPlan) -> list[tuple]:
    """Return the paths of stored long fields that would lose precision in the planned cast to double."""
    paths = [
        path
        for path, leaf_type in schemas.iter_leaves(plan.stored)
        if leaf_type == LONG
    ]
    if not (
        paths := [
            path
            for path in paths
            if schemas.get_type_at_path(plan.schema, path) == DoubleType()
        ]
    ):
        return []
    checks = []
    for path in paths:
        long_schema = schemas.build_nested_type(path, LONG)
        double_schema = schemas.build_nested_type(path, DoubleType())
        value = schemas.cast_column(
            col("record"),
            schemas.null_types_to_string(plan.table.schema()),
            long_schema,
        )
        checks.append(
            bool_or(
                ~schemas.cast_column(
                    value.cast(double_schema), double_schema, long_schema
                ).eqNullSafe(value)
            )
        )
    lossy_flags = (
        plan.table.read().select(struct("*").alias("record")).agg(*checks).first()
    )
    return [path for path, is_lossy in zip(paths, lossy_flags) if is_lossy]


def _check_type_family(declared_schema: StructType, column: StructField) -> None:
    for path, leaf_type in schemas.iter_leaves(StructType([column])):
        expected_type = schemas.get_type_at_path(declared_schema, path)
        if (
            expected_type is not None
            and leaf_type != NullType()
            and not schemas.same_kind(expected_type, leaf_type)
        ):
            mismatch = f"{expected_type.simpleString()} in the target, but the file has {leaf_type.simpleString()} values"
            raise schemas.TypeConflictError(
                f"Column '{'.'.join(filter(None, path))}' is {mismatch}."
            )


def _compare_types(
    plans: Iterable[TargetPlan],
) -> tuple[dict[str, str], dict[str, StructType]]:
    """Return type conflict messages and the target subschemas that need value checks, both keyed by leaf id."""
    conflicts, value_checks = {}, {}
    for plan in plans:
        for leaf in plan.arrivals:
            try:
                if subschema := plan.doubtful_part(leaf):
                    value_checks[leaf.id] = subschema
            except schemas.TypeConflictError as error:
                conflicts[leaf.id] = str(error)
    return conflicts, value_checks


def _reject_type_conflicts(files: DataFrame, conflicts: Mapping[str, str]) -> DataFrame:
    conflict_expr = f"array_min(transform(columns, found -> {map_lookup(conflicts, _COLUMN_ID_EXPR)}))"
    return with_columns(files, fault=f"coalesce(fault, {conflict_expr})")


def _reject_incompatible_values(
    files: DataFrame,
    plans: Iterable[TargetPlan],
    value_checks: Mapping[str, StructType],
) -> tuple[DataFrame, int]:
    """Read the columns to check as strings, then reject and count the files with an incompatible value."""
    files_to_check = files.filter(
        f"fault IS NULL AND exists(columns, found -> {_COLUMN_ID_EXPR} IN ({string_literals(value_checks)}))"
    )
    check_results = []
    for plan in plans:
        if subschemas := [
            value_checks[leaf.id] for leaf in plan.arrivals if leaf.id in value_checks
        ]:
            formats = {
                leaf.file_format for leaf in plan.arrivals if leaf.id in value_checks
            }
            format_summaries = _summarize_incoming(
                leaf for leaf in plan.appends() if leaf.file_format in formats
            )
            target_files = files_to_check.filter(
                f"target_table = {literal(plan.table.name)}"
            )
            check_results.append(
                _find_incompatible_values(
                    target_files,
                    format_summaries,
                    schemas.evolve_schema(StructType(), subschemas),
                )
            )
    cast_errors = aggregate(union_all(check_results), ["file_no"], misfit="min(misfit)")
    checked_files = with_columns(
        files.join(cast_errors, "file_no", "left"), fault="coalesce(fault, misfit)"
    )
    checked_files, rejected_count = materialize_and_count(
        checked_files, "misfit IS NOT NULL"
    )
    return checked_files.drop("misfit"), rejected_count


def _find_incompatible_values(
    files: DataFrame,
    format_summaries: Mapping[str, FormatSummary],
    subschema: StructType,
) -> DataFrame:
    text_rows = deliveries.read(
        files,
        format_summaries,
        schemas.map_leaves(subschema, lambda leaf: TEXT),
        ["file_no"],
    )
    messages = [
        when(
            ~bool_and(
                is_losslessly_castable(
                    col(schemas.value_alias(position)), column.dataType
                )
            ),
            f"Column '{column.name}' has a value that does not fit the target's {column.dataType.simpleString()}.",
        )
        for position, column in enumerate(subschema)
    ]
    return text_rows.groupBy("file_no").agg(coalesce(*messages).alias("misfit"))


def _superseded_condition(plans: Iterable[TargetPlan]) -> str:
    conditions = []
    for plan in plans:
        if plan.last_overwrite is not None:
            config_id, source_file, file_no = plan.last_overwrite
            overwrite_order = f"struct({config_id}L AS config_id, {literal(source_file)} AS source_file, {file_no}L AS file_no)"
            conditions.append(
                f"target_table = {literal(plan.table.name)} AND {_LOAD_ORDER_EXPR} < {overwrite_order}"
            )
    return " OR ".join(conditions) or "false"


def _summarize_incoming(leaves: Iterable[_IncomingLeaf]) -> dict[str, FormatSummary]:
    file_counts = defaultdict(int)
    columns = defaultdict(list)
    for leaf in leaves:
        if leaf.column is None:
            file_counts[leaf.file_format] += leaf.files
        else:
            columns[leaf.file_format].append(leaf.column)
    return {
        file_format: FormatSummary(count, columns[file_format])
        for file_format, count in file_counts.items()
    }
