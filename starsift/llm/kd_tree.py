"""A k-d tree with leaves of near-equal byte size, built using only native Spark functions.

Each node covers a range of leaves. It is split along the dimension with the widest spread, at the
weighted median: the point that divides its bytes in the same ratio as its leaves. All nodes on a
level are split together. Medians are exact and are found without sorting, by repeatedly refining
the histogram bin that contains the median. Bins are partially aggregated before the shuffle, so a
skewed value shared by a third of all rows adds no cost and is split like any other value.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    call_function,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    row_number,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DateType, NumericType, TimestampType

from starsift.functions.columns import ColumnOrName, as_column, with_pushdown_barrier
from starsift.storage.scratch import materialize

# Only a few numbers per leaf are collected from, or sent to, the executors.
MAX_LEAVES = 1 << 18

# Each axis has one sort key that packs a row's coordinate, group hash and member hash.
_COORDINATE_BITS = 20
_GROUP_BITS = 26
_MEMBER_BITS = 16
_HISTOGRAM_BIN_BITS = 10

# A group is split only if its weight exceeds both the maximum row weight and this share of a leaf.
_WHOLE_GROUP_SHARE = 0.02


@dataclass(frozen=True)
class KdTree:
    """A k-d tree in which split ``n`` lies just before leaf ``n`` and belongs to node ``n``.

    A row goes to the right child if its ``point`` is at least ``cuts[n]`` on axis ``axes[n]``.
    """

    point: Column
    axes: list[int]
    cuts: list[int]

    @property
    def n_leaves(self) -> int:
        """The number of leaves."""
        return len(self.cuts)

    def route(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add or replace ``output_col`` with each row's leaf index, without a shuffle."""
        return df.withColumn(
            output_col, self.node_at((self.n_leaves - 1).bit_length())["node"]
        )

    def node_at(self, depth: int) -> Column:
        """Return a struct of a row's ``node`` at ``depth``, its ``size`` and the ``point``."""

        def make_node(first_leaf: Column, size: Column, point: Column) -> Column:
            node = first_leaf + _half(size)
            return struct(node.alias("node"), size.alias("size"), point.alias("point"))

        def descend(current: Column, _: Column) -> Column:
            node = current["node"]
            size = current["size"]
            point = current["point"]
            is_right = get(
                point, _literal_array_element(self.axes, node, "int")
            ) >= _literal_array_element(self.cuts, node)
            right = make_node(node, size - _half(size), point)
            return when(is_right, right).otherwise(
                make_node(node - _half(size), _half(size), point)
            )

        root = make_node(lit(0), lit(self.n_leaves), self.point)
        return aggregate(array_repeat(lit(0), depth), root, descend)


def build_tree(
    df: DataFrame,
    dimensions: Sequence[ColumnOrName],
    weight: Column,
    group_hash: Column,
    member_hash: Column,
    target_weight: int,
    n_leaves: int | None = None,
) -> KdTree:
    """Build a tree that splits ``df`` into leaves of ``target_weight``, or into ``n_leaves``.

    Numeric, date and timestamp values are normalized by their global range. Other types are hashed,
    which keeps equal values together. Null and non-finite values sort first. If several dimensions
    have the same spread, the first is split. Ties between rows are broken by ``group_hash`` and
    then ``member_hash``. A split is within half a row, or half an unsplit group, of the median.
    """
    types = [field.dataType for field in df.select(*dimensions).schema]
    values = array(*map(_to_finite_number, map(as_column, dimensions), types))
    tiebreaker = shiftleft(
        _low_bits(group_hash, _GROUP_BITS), _MEMBER_BITS
    ) + _low_bits(member_hash, _MEMBER_BITS)
    values_df = materialize(
        df.select(
            values.alias("values"), tiebreaker.alias("tie"), weight.alias("weight")
        )
    )
    total_weight, max_row_weight, *ranges = values_df.agg(
        F.sum("weight"),
        F.max("weight"),
        *_axis_range_aggregates(col("values"), len(types)),
    ).first()
    n_leaves = (
        math.ceil((total_weight or 1) / target_weight) if n_leaves is None else n_leaves
    )
    if not types or not 1 <= n_leaves <= MAX_LEAVES:
        raise ValueError(f"a tree needs a dimension, and from 1 to {MAX_LEAVES} leaves")
    max_unsplit_weight = max(
        max_row_weight or 0, _WHOLE_GROUP_SHARE * (total_weight or 0) / n_leaves
    )

    tree = KdTree(
        _build_point(col("values"), col("tie"), ranges), [0] * n_leaves, [0] * n_leaves
    )
    for depth in range((n_leaves - 1).bit_length()):
        routed_df = values_df.select(
            with_pushdown_barrier(tree.node_at(depth)).alias("place"), "weight"
        )
        points_df = routed_df.select("place.*", "weight").filter("size > 1")
        searches = _select_split_axes(points_df, len(types)).collect()
        while searches:
            median_bins = _narrow_median_search(points_df, searches, n_leaves).collect()
            for median_bin in median_bins:
                tree.axes[median_bin.node], tree.cuts[median_bin.node] = (
                    median_bin.axis,
                    median_bin.cut,
                )
            searches = [
                median_bin
                for median_bin in median_bins
                if not _is_indivisible(median_bin, max_unsplit_weight)
            ]
    return KdTree(_build_point(values, tiebreaker, ranges), tree.axes, tree.cuts)


def _to_finite_number(value: Column, kind: DataType) -> Column:
    """Convert a value to a finite double or null, halved so that differences cannot overflow."""
    if isinstance(kind, DateType):
        value = unix_date(value)
    elif not isinstance(kind, NumericType | TimestampType):
        value = when(value.isNotNull(), xxhash64(value))
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number / 2)


def _low_bits(hash_col: Column, n_bits: int) -> Column:
    return hash_col.cast("long").bitwiseAND((1 << n_bits) - 1)


def _axis_range_aggregates(values: Column, n_axes: int) -> list[Column]:
    axes = (values[axis] for axis in range(n_axes))
    return [
        struct(F.min(axis).alias("low"), F.max(axis).alias("high")) for axis in axes
    ]


def _build_point(
    values: Column, tiebreaker: Column, ranges: Sequence[tuple[float, float]]
) -> Column:
    """Build an array with the row's sort key for each axis."""

    def build_sort_key(value: Column, low: float | None, high: float | None) -> Column:
        normalized = (value - low) / (high - low) if low != high else value * 0
        quantized = floor(least(greatest(normalized, lit(0.0)), lit(1.0)) * n_steps)
        coordinate = when(value.isNotNull(), quantized + 1).otherwise(0)
        return shiftleft(coordinate, _GROUP_BITS + _MEMBER_BITS) + tiebreaker

    n_steps = (1 << _COORDINATE_BITS) - 2
    return array(
        *[build_sort_key(values[axis], *bounds) for axis, bounds in enumerate(ranges)]
    )


def _half(size: Column) -> Column:
    return shiftright(size, 1)


def _literal_array_element(
    numbers: Sequence[float], index: Column, kind: str = "long"
) -> Column:
    """Return ``numbers[index]``, embedding the list in the query plan as a single literal."""
    return get(
        split(lit(",".join(map(str, numbers))), ",").cast(f"array<{kind}>"), index
    )


def _is_indivisible(median_bin: Row, max_unsplit_weight: float) -> bool:
    is_single_group = median_bin.low >> _MEMBER_BITS == median_bin.high >> _MEMBER_BITS
    return median_bin.low == median_bin.high or (
        is_single_group and median_bin.weight <= max_unsplit_weight
    )


def _select_split_axes(points_df: DataFrame, n_axes: int) -> DataFrame:
    """Select each node's split ``axis`` and initialize its median search.

    ``low`` and ``high`` bound the sort keys, and ``goal`` is the left child's target weight.
    """
    node_stats_df = points_df.groupBy("node", "size").agg(
        array(*_axis_range_aggregates(col("point"), n_axes)).alias("spans"),
        F.sum("weight").alias("total"),
        count("*").alias("n_rows"),
    )
    widths = transform(
        "spans", lambda span: _coordinate(span["high"]) - _coordinate(span["low"])
    )
    axis = (array_position(widths, array_max(widths)) - 1).cast("int")
    size = col("size")
    return node_stats_df.withColumn("axis", axis).select(
        "node",
        "axis",
        (col("total") / size * _half(size)).alias("goal"),
        _half(size).alias("least_rows"),
        (col("n_rows") - size + _half(size)).alias("most_rows"),
        *[get("spans", "axis")[bound].alias(bound) for bound in ("low", "high")],
        *[lit(0).alias(name) for name in ("weight_before", "rows_before")],
    )


def _coordinate(sort_key: Column) -> Column:
    return shiftright(sort_key, _GROUP_BITS + _MEMBER_BITS)


def _narrow_median_search(
    points_df: DataFrame, searches: Sequence[Row], n_leaves: int
) -> DataFrame:
    """Narrow each search's key range to the histogram bin that contains the weighted median.

    The median is the first row at which the left child reaches its target weight, provided every
    leaf can still get a row. ``cut`` assigns the bin to whichever side gives the better balance,
    or to the side that needs its rows.
    """
    searches_by_node = {search.node: search for search in searches}

    def lookup_search_field(name: str, kind: str = "long") -> Column:
        values = [
            searches_by_node[node][name] if node in searches_by_node else -1
            for node in range(n_leaves)
        ]
        return _literal_array_element(values, col("node"), kind).alias(name)

    sort_key = get("point", "axis")
    range_bits = length(F.bin(col("low").bitwiseXOR(col("high"))))
    shift = greatest(
        range_bits - _HISTOGRAM_BIN_BITS,
        (range_bits > _MEMBER_BITS).cast("int") * _MEMBER_BITS,
    )
    count_cols = map(
        lookup_search_field, ("least_rows", "most_rows", "weight_before", "rows_before")
    )
    histogram_df = (
        points_df.select(
            "*",
            lookup_search_field("axis", "int"),
            lookup_search_field("low"),
            lookup_search_field("high"),
        )
        .filter(sort_key.between(col("low"), col("high")))
        .groupBy(
            "node", "axis", call_function("shiftright", sort_key, shift).alias("bar")
        )
        .agg(
            F.min(sort_key).alias("low"),
            F.max(sort_key).alias("high"),
            F.sum("weight").alias("weight"),
            count("*").alias("rows"),
        )
        .select("*", lookup_search_field("goal", "double"), *count_cols)
    )
    bin_window = Window.partitionBy("node").orderBy("bar")
    preceding_totals = {
        f"{name}_before": col(f"{name}_before")
        + F.sum(name).over(bin_window)
        - col(name)
        for name in ("weight", "rows")
    }
    running_weight, running_rows = (
        col(f"{name}_before") + col(name) for name in ("weight", "rows")
    )
    reaches_target = (running_weight >= col("goal")) & (
        running_rows >= col("least_rows")
    )
    goes_right = expr("weight_before + weight / 2 > goal AND rows_before >= least_rows")
    return (
        histogram_df.withColumns(preceding_totals)
        .filter(reaches_target | (running_rows >= col("most_rows")))
        .withColumn("bar", row_number().over(bin_window))
        .filter("bar = 1")
        .withColumn("cut", when(goes_right, col("low")).otherwise(col("high") + 1))
    )
