"""Pair generation for items that share a key, using blocks of bounded size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.operators.joins import skew_safe_join
from starsift.operators.partitioning import repartition_by_keys
from starsift.storage.scratch import materialize

TILE_SIZE = 256


def tile_blocks(
    df: DataFrame, keys: Sequence[str], item: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Split each group into tiles of about ``tile_size`` items and emit one block per tile pair.

    Returns ``keys``, the item arrays ``left`` and ``right``, and ``diagonal``, which is true when
    a tile is paired with itself. Each item pair in a group is covered by exactly one block. A large
    group's blocks are distributed across the cluster. Keys must be non-null and items must be
    unique within a group. ``df`` is scanned twice.
    """
    # Materialize so that Spark knows how few large groups there are before it plans a shuffle join.
    large_groups = materialize(
        df.groupBy(*keys)
        .agg(ceil(F.count("*") / tile_size).alias("_tiles"))
        .filter(col("_tiles") > 1)
    )
    n_tiles = coalesce("_tiles", lit(1))
    replicated = (
        skew_safe_join(df.select(*keys, item), large_groups, keys)
        .withColumn("_own", pmod(xxhash64(item), n_tiles))
        .withColumn("_other", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(
            {"_low": least("_own", "_other"), "_high": greatest("_own", "_other")}
        )
    )
    block_keys = [*keys, "_low", "_high"]
    is_left = col("_own") == col("_low")
    blocks = (
        repartition_by_keys(replicated, *block_keys)
        .groupBy(*block_keys)
        .agg(
            collect_list(when(is_left, col(item))).alias("left"),
            collect_list(when(~is_left, col(item))).alias("right"),
        )
    )
    is_diagonal = col("_low") == col("_high")
    right = when(is_diagonal, col("left")).otherwise(col("right"))
    return blocks.select(
        *keys, "left", right.alias("right"), is_diagonal.alias("diagonal")
    )


def co_occurrences(
    df: DataFrame, keys: Sequence[str], item: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return one ``keys, first, second`` row per unordered pair of items with the same keys.

    The output is quadratic in the group size, so callers should downsample large groups first and
    aggregate the result in the stage that produces it.
    """
    return (
        tile_blocks(df, keys, item, tile_size)
        .select(*keys, "right", "diagonal", posexplode("left").alias("_i", "first"))
        .select(
            *keys, "diagonal", "_i", "first", posexplode("right").alias("_j", "second")
        )
        .filter(~col("diagonal") | (col("_i") < col("_j")))
        .select(*keys, "first", "second")
    )


def pairs_within_reach(
    df: DataFrame, keys: Sequence[str], item: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the ``co_occurrences`` where ``first < second`` and ``second.size <= first.reach``.

    ``item`` is a struct with ``size`` as its first field and a ``reach`` field. An item's matches
    form a contiguous range of a sorted tile, found by binary search, so no other pair is generated.
    """

    def find_match_range(first: Column) -> Column:
        start = _count_leading(col("others"), lambda other: other <= first)
        end = _count_leading(
            col("others"), lambda other: other["size"] <= first["reach"]
        )
        return struct(first.alias("first"), start.alias("_start"), end.alias("_end"))

    blocks = tile_blocks(df, keys, item, tile_size)
    directions = when(col("diagonal"), lit([True])).otherwise(lit([True, False]))
    probe_items = expr("if(_forward, left, right)")
    candidates = expr("if(_forward, right, left)")
    return (
        blocks.withColumn("_forward", explode(directions))
        .select(*keys, probe_items.alias("own"), sort_array(candidates).alias("others"))
        .withColumn("runs", transform("own", find_match_range))
        .select(*keys, "others", inline_outer("runs"))
        .filter(col("_start") < col("_end"))
        .withColumn("_place", explode(sequence("_start", col("_end") - 1)))
        .select(*keys, "first", get("others", "_place").alias("second"))
    )


def both_ways(pairs: DataFrame, **columns: tuple[str, str]) -> DataFrame:
    """Emit each row twice, once per direction, without recomputing the input.

    Each new column takes its value from the first source column in one copy and from the second in
    the other, as in ``both_ways(edges, source=("a", "b"), target=("b", "a"))``.
    """
    structs = [
        struct(
            *[col(sources[direction]).alias(name) for name, sources in columns.items()]
        )
        for direction in range(2)
    ]
    return pairs.select("*", inline(array(*structs)))


def _count_leading(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the items matching ``predicate`` by binary search. Matches must form a prefix."""

    def advance(count: Column, bit: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), bit)
        return when(predicate(get(items, next_count - 1)), next_count).otherwise(count)

    bits = sequence(length(F.bin(size(items))) - 1, lit(0))
    return aggregate(bits, lit(0), advance)
