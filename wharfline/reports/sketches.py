"""Compact summaries of large target tables: approximate distinct counts, hot keys and samples."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from wharfline.functions.sql import aggregate, with_columns, literal, quoted
from wharfline.operators.keys import deduplicate_by_key
from wharfline.runtime import materialize_with_size_stats

# 2^14 registers give a standard error below one percent.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch of this size has a count error below 0.1 percent of the rows.
_MAX_ITEMS_TRACKED = 5_000


def build_daily_sketches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `row_count` and a HyperLogLog sketch of each key column per `load_day`.

    Sketches of new rows can be appended to the stored ones, even for a day that already has a sketch.
    """
    sketch_exprs = {
        key: f"hll_sketch_agg({quoted(key)}, {_HLL_LG_CONFIG_K})" for key in keys
    }
    return aggregate(
        df,
        ["date(_ingestion_timestamp) AS load_day"],
        row_count="count(*)",
        **sketch_exprs,
    )


def estimate_distinct_counts(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each key's daily and cumulative (`<key>_to_date`) distinct counts from `build_daily_sketches` output."""
    union_exprs = {key: f"hll_union_agg({quoted(key)})" for key in keys}
    merged_sketches = aggregate(
        sketches, ["load_day"], row_count="sum(row_count)", **union_exprs
    )
    daily = {key: f"hll_sketch_estimate({quoted(key)})" for key in keys}
    cumulative = {
        f"{key}_to_date": f"hll_sketch_estimate({union_exprs[key]} OVER (ORDER BY load_day))"
        for key in keys
    }
    return with_columns(merged_sketches, **daily, **cumulative)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that make up at least `min_share` of a key's non-null rows, in one pass without a keyed shuffle.

    The threshold is set below `min_share`, so that an undercount cannot cause a false negative.
    """
    threshold = 0.75 * min_share
    summaries = ", ".join(
        f"""struct({literal(key)} AS column_name, count({quoted(key)}) AS total_rows,
                   approx_top_k({quoted(key)}, {ceil(1 / threshold) + 1}, {_MAX_ITEMS_TRACKED}) AS frequent)"""
        for key in keys
    )
    return (
        df.selectExpr(f"array({summaries}) AS summaries")
        .selectExpr("inline(summaries)")
        .selectExpr(
            "column_name",
            "total_rows",
            "inline(frequent) AS (key_value, estimated_rows)",
        )
        .filter(f"key_value IS NOT NULL AND estimated_rows >= {threshold} * total_rows")
        .select("column_name", "key_value", "total_rows", "estimated_rows")
    )


def sample_per_group(df: DataFrame, group_column: str, sample_size: int) -> DataFrame:
    """Sample `sample_size` rows uniformly from each group, numbered by `sample_no` and independent of row order.

    Each row gets a pseudorandom score from a hash of its values, and the lowest scores are selected.
    Only the hashes are shuffled, to count duplicate rows. Spark then limits each task to the lowest
    `sample_size` scores per group before ranking, and a second scan fetches the selected rows.

    At most `sample_size` of n duplicate rows can be selected, so only their lowest scores are generated.
    Scores are exponentially distributed, so the gaps between sorted scores are too, with rates n, n - 1, ...
    """
    quoted_columns = list(map(quoted, df.columns))
    hash_inputs = ", ".join(f"{column}, {column} IS NULL" for column in quoted_columns)
    row_key = ["_group", "_seed"]
    hashed = with_columns(
        df, _group=f"xxhash64({quoted(group_column)})", _seed=f"xxhash64({hash_inputs})"
    )
    duplicate_counts = aggregate(hashed, row_key, n="count(*)")
    uniform = "((xxhash64(_seed, k) >>> 11) + 1) / pow(2, 53)"
    scores = with_columns(
        with_columns(
            duplicate_counts,
            copy_no=f"explode(sequence(0, least(n, {sample_size}) - 1))",
        ),
        lot=f"aggregate(sequence(0, copy_no), 0D, (so_far, k) -> so_far - ln({uniform}) / (n - k))",
    )
    ranked = scores.selectExpr(
        *row_key,
        "row_number() OVER (PARTITION BY _group ORDER BY lot, _seed) AS sample_no",
    )
    sampled_keys = materialize_with_size_stats(
        ranked.filter(f"sample_no <= {sample_size}")
    )
    sampled_rows = deduplicate_by_key(
        hashed.join(sampled_keys, row_key, "left_semi"), row_key
    )
    return sampled_rows.join(sampled_keys, row_key).selectExpr(
        "sample_no", *quoted_columns
    )
