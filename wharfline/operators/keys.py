"""Skew-tolerant keyed operators: deduplication, upsert and lookup joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wharfline.functions.sql import aggregate, quoted

BROADCAST_THRESHOLD_BYTES = 64 << 20
_NUM_SALT_BUCKETS = 32


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_cols: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Return one complete row per key, independent of input order.

    Keeps the latest row by `timestamp_cols`, breaking ties by the other columns in schema order,
    ascending. Nulls always sort last. `extra_aggs` are computed over all rows of each key. This is
    implemented as an aggregation, so each task reduces a hot key to one row before the shuffle.
    """
    sort_exprs = [
        f"{name} IS NULL, -unix_micros({name})" for name in map(quoted, timestamp_cols)
    ]
    sort_exprs += [
        f"{quoted(name)} IS NULL, {quoted(name)}"
        for name in df.columns
        if name not in keys
    ]
    deduplicated_df = aggregate(
        df,
        map(quoted, keys),
        _winner=f"min(struct({', '.join(sort_exprs)}))",
        **extra_aggs,
    )
    select_exprs = [
        quoted(name) if name in keys else f"_winner.{quoted(name)}"
        for name in df.columns
    ]
    return deduplicated_df.selectExpr(*select_exprs, *extra_aggs)


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Upsert `source`, which must have the target's columns, into `target`. Keys must be unique in both.

    Matched rows take the source values, including nulls, except in the `keep` columns. Unmatched
    rows from either side pass through unchanged.
    """
    value_cols_sql = ", ".join(
        quoted(name) for name in target.columns if name not in keys
    )
    old_df = target.selectExpr(*map(quoted, keys), f"struct({value_cols_sql}) AS _old")
    new_df = source.selectExpr(*map(quoted, keys), f"struct({value_cols_sql}) AS _new")

    def build_merge_expr(name: str) -> str:
        precedence = "_old, _new" if name in keep else "_new, _old"
        return (
            quoted(name)
            if name in keys
            else f"coalesce({precedence}).{quoted(name)} AS {quoted(name)}"
        )

    return old_df.join(new_df, list(keys), "full_outer").selectExpr(
        *map(build_merge_expr, target.columns)
    )


def join_skewed(
    skewed_df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per key.

    Adaptive query execution (AQE) broadcasts a small aggregate, and otherwise splits the skewed
    partitions of `skewed_df`. Splitting requires both sides to come directly from a shuffle, which an
    aggregate already partitioned by the join key does not. The null-safe comparison hashes
    differently, forcing a separate shuffle of the aggregate. Null keys still never match.
    """
    key_aliases = {key: f"_key{position}" for position, key in enumerate(keys)}
    agg_df = agg_df.withColumnsRenamed(key_aliases).filter(
        " AND ".join(f"{key} IS NOT NULL" for key in key_aliases.values())
    )
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return skewed_df.join(agg_df, expr(join_condition), how).drop(*key_aliases.values())


def join_stream(
    stream_df: DataFrame,
    static_df: DataFrame,
    key: str,
    broadcast_up_to: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join a potentially skewed stream to a static table with one row per key.

    AQE does not run in stateful streams, so this estimates the table's size and broadcasts it if it
    is small. Otherwise every join key is salted to spread its stream rows across several tasks.
    """
    (estimated_bytes,) = static_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    if estimated_bytes <= broadcast_up_to:
        return stream_df.join(broadcast(static_df), key)
    salted_df = stream_df.selectExpr(
        "*", f"pmod(xxhash64(*), {_NUM_SALT_BUCKETS}) AS _salt"
    )
    replicated_df = static_df.selectExpr(
        "*", f"explode(sequence(0L, {_NUM_SALT_BUCKETS - 1}L)) AS _salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"]).drop("_salt")
