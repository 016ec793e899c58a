"""Frequent pair mining without enumerating every pair in every group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from martwright.operators.joins import skew_safe_join
from martwright.sources.scratch import materialize

# Approximate number of a group's members per block when generating candidate pairs.
TILE_SIDE = 256


def find_frequent_pairs(
    memberships: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return all member pairs `a < b` that share at least two groups, with the exact `shared` count.

    `memberships` must contain distinct (`group`, `member`) rows and is scanned more than once.

    Single-member groups and members of only one group are filtered out first. Members of exactly
    the same groups form an equivalence class: they pair with each other and with the same other
    members, so only one representative per class is compared.
    """
    shared_groups = (
        memberships.groupBy("group").count().filter("count > 1").drop("count")
    )
    memberships = materialize(
        skew_safe_join(memberships, shared_groups, ["group"], "inner")
    )
    signature = [bit_xor(xxhash64(lit(seed), "group")) for seed in range(2)]
    member_signatures = materialize(
        memberships.groupBy("member")
        .agg(struct(count("*").alias("groups"), *signature).alias("signature"))
        .filter("signature.groups > 1")
    )
    classes = member_signatures.groupBy("signature").agg(
        expr("min(member) first"), expr("count(*) size")
    )
    class_members = materialize(
        skew_safe_join(member_signatures, classes, ["signature"], "inner")
    )
    representatives = class_members.filter("member = first").select("member")
    inter_class_pairs = (
        _prefix_filtered_pairs(
            materialize(memberships.join(representatives, "member")), tile_side
        )
        .join(class_members.selectExpr("first AS a", "member AS one"), "a")
        .join(class_members.selectExpr("first AS b", "member AS other"), "b")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b", "shared")
    )
    class_groups = class_members.selectExpr(
        "first AS group", "size", "member", "signature.groups"
    )
    intra_class_pairs = _tiled_pairs(class_groups.filter("size > 1"), tile_side)
    return inter_class_pairs.union(
        intra_class_pairs.select("left.member", "right.member", "left.groups")
    )


def _prefix_filtered_pairs(memberships: DataFrame, tile_side: int) -> DataFrame:
    """Find pairs that share at least two groups, using prefix filtering to prune candidates.

    A pair that shares two groups shares one that is neither member's largest (the prefix filter
    of Chaudhuri, Ganti and Kaushik, ICDE 2006). Each member is therefore removed from its largest
    group before candidate generation, and that group is checked by a lookup afterwards. The largest
    group overall is never expanded; every other group keeps only members of a larger one.
    """
    group_sizes = (
        memberships.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    )
    with_sizes = materialize(
        skew_safe_join(memberships, group_sizes, ["group"], "inner")
    )
    largest_groups = materialize(
        with_sizes.groupBy("member")
        .agg(
            F.max(struct("size", "group"))["group"].alias("group"),
            count("*").alias("groups"),
        )
        .filter("groups > 1")
        .drop("groups")
    )
    prefix_memberships = (
        with_sizes.join(largest_groups.withColumnRenamed("group", "largest"), "member")
        .filter("group != largest")
        .select("group", "size", "member", "largest")
    )
    candidates = (
        _tiled_pairs(prefix_memberships, tile_side)
        .groupBy(
            col("left.member").alias("a"),
            col("right.member").alias("b"),
            col("left.largest").alias("largest_a"),
            col("right.largest").alias("largest_b"),
        )
        .count()
    )
    a_memberships = with_sizes.selectExpr(
        "group AS largest_b", "member AS a", "1 AS a_in_largest_b"
    )
    b_memberships = with_sizes.selectExpr(
        "group AS largest_a", "member AS b", "1 AS b_in_largest_a"
    )
    # If each member is in the other's largest group, it is the same group, so count it once.
    return (
        candidates.join(a_memberships, ["largest_b", "a"], "left")
        .join(b_memberships, ["largest_a", "b"], "left")
        .selectExpr(
            "a", "b", "count + coalesce(a_in_largest_b, b_in_largest_a, 0) AS shared"
        )
        .filter("shared > 1")
    )


def _tiled_pairs(members: DataFrame, tile_side: int) -> DataFrame:
    """Generate candidate pairs with a tiled self-join that spreads large groups across tasks."""
    blocks = (
        members.withColumn("blocks", ceil(col("size") / tile_side))
        .groupBy("group", "blocks", pmod(xxhash64("member"), "blocks").alias("block"))
        .agg(
            collect_list(struct(members.drop("group", "size").columns)).alias("members")
        )
    )
    block_ids_sql = "explode(sequence(0, blocks - 1))"
    left_blocks = blocks.selectExpr(
        "group", "block AS x", f"{block_ids_sql} AS y", "members AS lefts"
    )
    right_blocks = blocks.selectExpr(
        "group", f"{block_ids_sql} AS x", "block AS y", "members AS rights"
    )
    return (
        left_blocks.join(right_blocks, ["group", "x", "y"])
        .select(explode("lefts").alias("left"), "rights")
        .select("left", explode("rights").alias("right"))
        .filter(col("left.member") < col("right.member"))
    )
