"""Running totals and lag/lead over groups that are too large for one task.

A window function sends an entire group to one task. These operators instead range-partition the
rows into evenly sized slices, apply the window within each slice, and use one summary row per
slice to handle the boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wharfline.functions.sql import aggregate, with_columns, quoted
from wharfline.operators.schemas import as_nullable
from wharfline.runtime import materialize, create_small_dataframe

SLICE_COLUMN = "_slice"


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add a slice ID, with at most one slice per shuffle partition.

    The result is materialized because Spark resamples the range boundaries on every evaluation.
    """
    return materialize(
        df.repartitionByRange(*order_by).selectExpr(
            "*", f"spark_partition_id() AS {SLICE_COLUMN}"
        )
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_expr: str, output_col: str
) -> DataFrame:
    """Add a global running total of the integer expression `value_expr`, including the current row."""
    sliced_df = assign_range_slices(df, order_by)
    order_sql = ", ".join(map(quoted, order_by))
    totals_by_slice = dict(
        aggregate(
            sliced_df, [SLICE_COLUMN], total=f"coalesce(sum({value_expr}), 0)"
        ).collect()
    )
    totals = [
        totals_by_slice.get(slice_id, 0)
        for slice_id in range(max(totals_by_slice, default=0))
    ]
    offset_expr = f"array({', '.join(f'{total}L' for total in accumulate(totals, initial=0))})[{SLICE_COLUMN}]"
    window_sum_expr = f"sum({value_expr}) OVER (PARTITION BY {SLICE_COLUMN} ORDER BY {order_sql} ROWS UNBOUNDED PRECEDING)"
    return with_columns(
        sliced_df, **{output_col: f"{offset_expr} + {window_sum_expr}"}
    ).drop(SLICE_COLUMN)


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive global row number starting at 1."""
    return with_running_total(df, order_by, "1", output_col)


def with_adjacent_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the `previous` and `next` rows of the same key as structs, or null. `order_by` must be unique per key."""
    order_sql = ", ".join(map(quoted, [*keys, *order_by]))
    sliced_df = with_columns(
        assign_range_slices(df, [*keys, *order_by]),
        _row=f"struct({', '.join(map(quoted, df.columns))})",
    )
    boundaries_df = aggregate(
        sliced_df,
        [SLICE_COLUMN],
        _before=f"max_by(_row, struct({order_sql}))",
        _after=f"min_by(_row, struct({order_sql}))",
    )
    slice_ids, last_rows, first_rows = (
        boundaries_df.toArrow().sort_by(SLICE_COLUMN).to_pydict().values()
    )
    slice_neighbours = zip(slice_ids, [None, *last_rows], [*first_rows[1:], None])
    slice_neighbours_df = create_small_dataframe(
        df.sparkSession, slice_neighbours, as_nullable(boundaries_df.schema)
    )
    window_sql = f"OVER (PARTITION BY {SLICE_COLUMN} ORDER BY {order_sql})"
    adjacent_df = sliced_df.join(
        broadcast(slice_neighbours_df), SLICE_COLUMN
    ).selectExpr(
        "_row.*",
        f"coalesce(lag(_row) {window_sql}, _before) AS previous",
        f"coalesce(lead(_row) {window_sql}, _after) AS next",
    )

    def null_if_key_differs(adjacent_col: str) -> str:
        same_key = " AND ".join(
            f"{adjacent_col}.{key} <=> {key}" for key in map(quoted, keys)
        )
        return f"if({same_key or 'true'}, {adjacent_col}, NULL)"

    return with_columns(
        adjacent_df,
        previous=null_if_key_differs("previous"),
        next=null_if_key_differs("next"),
    )
