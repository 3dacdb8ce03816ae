"""Select, deduplicate and filter documents in DataFrames that may have arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from wharfline.functions.sql import aggregate, with_columns
from wharfline.runtime import materialize_with_size_stats

# A hash table with this many ids takes about 100 MB.
BROADCAST_IDS = 2_000_000
_NUM_SALTS = 256


def rename_by_position(rows: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns by position to avoid collisions with internal columns, and also return the name mapping.

    A duplicate column name maps to its first occurrence. `toDF(*rows.columns)` restores the original names.
    """
    positional_names = [f"_{position}" for position in range(len(rows.columns))]
    return rows.toDF(*positional_names), dict(
        reversed(list(zip(rows.columns, positional_names)))
    )


def select_and_cast(rows: DataFrame, /, **types: str) -> DataFrame:
    """Select columns by exact name and cast them to the given SQL types."""
    renamed, column_map = rename_by_position(rows)
    if missing := [name for name in types if name not in column_map]:
        raise ValueError(f"The input lacks the columns {missing}.")
    return renamed.selectExpr(
        *[
            f"CAST({column_map[name]} AS {sql_type}) AS {name}"
            for name, sql_type in types.items()
        ]
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return select_and_cast(documents, doc_id="bigint", text="string").selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row whose text sorts last. Rows with a null id are dropped.

    Duplicates are detected from the ids alone, so no text is shuffled if all ids are unique.
    """
    rows, column_map = rename_by_position(documents)
    id_col = column_map["doc_id"]
    text_col = column_map["text"]
    rows = rows.filter(f"{id_col} IS NOT NULL")
    duplicate_ids = materialize_with_size_stats(
        rows.groupBy(id_col).count().filter("count > 1").select(id_col)
    )
    if num_duplicate_ids := duplicate_ids.count():
        duplicate_ids = _broadcast_if_small(duplicate_ids, num_duplicate_ids)
        duplicate_rows = rows.join(duplicate_ids, id_col, "left_semi").select(
            id_col, struct(*rows.columns).alias("row")
        )
        deduplicated = aggregate(
            duplicate_rows,
            [id_col],
            row=f"max_by(row, struct(row.{text_col}, to_json(row)))",
        )
        rows = deduplicated.select("row.*").unionByName(
            rows.join(duplicate_ids, id_col, "left_anti")
        )
    return rows.toDF(*documents.columns)


def exclude_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `documents` with `excluded` on `doc_id`, preserving all document columns.

    The ids are counted first. A small set is broadcast to avoid shuffling the texts; a large one uses a regular join.
    """
    rows, column_map = rename_by_position(documents)
    ids = materialize_with_size_stats(excluded.select("doc_id"))
    ids = _broadcast_if_small(ids, ids.count())
    return rows.join(ids, expr(f"{column_map['doc_id']} = doc_id"), "left_anti").toDF(
        *documents.columns
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top `n` rows per group with their `rank`. `order_by` must define a total order.

    Designed for a few very large groups. Spark applies the rank limit within each task. A second, salted limit
    keeps the number of rows reaching a group's final task from growing with the number of tasks.
    """
    rows = with_columns(rows, salt=f"spark_partition_id() % {_NUM_SALTS}")
    for partition_cols in ([*keys, "salt"], keys):
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by})"
        rows = with_columns(rows, rank=rank_expr).filter(f"rank <= {n}")
    return rows.drop("salt")


def _broadcast_if_small(ids: DataFrame, num_ids: int) -> DataFrame:
    return broadcast(ids) if num_ids <= BROADCAST_IDS else ids
