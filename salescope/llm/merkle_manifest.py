"""A manifest that proves each row of a dataset: a hash tree for every group, and one over the groups.

Rows are leaves, ordered within their group. At every level each run of
``fanout`` neighbouring nodes is hashed into their parent, until one node per
group remains; the groups' nodes form the upper tree. A row can be checked
against the root with no more than the hashes beside its way up.

No tree is built in one task. Rows are numbered by a distributed sort. A level is
then joined with itself: the first node of every run looks up its siblings by
their computed positions and emits the parent. Ways down are joins of a level
with the one above. All levels but the lowest few are small, and each is stored, so
a lost executor repeats at most one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import stored

PROOF = "array<struct<slot:int,others:binary>>"
#: Rows of one task have row numbers that differ in these lowest bits only.
TASK_BITS = 33


def record_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values one after another: the length in bytes, a colon, the value; ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def as_text(digests: Column) -> Column:
    """Binary digests as lower-case hexadecimal text."""
    return F.lower(F.hex(digests))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with tree (a number per group, in order of the groups), at (place in the group) and n (the group's rows)."""
    ordered = stored(
        rows.repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_task", F.shiftright("_row", TASK_BITS))
    )
    parts = ordered.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_part")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    places = stored(
        parts.select(
            "_group",
            "_part",
            "_first",
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
            F.min("_first").over(whole).alias("tree"),
            F.sum("_n").over(whole).alias("n"),
        )
    )
    same = (F.col("_task") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group"))
    placed = ordered.join(places, same).withColumn("at", F.col("_before") + F.col("_row") - F.col("_first"))
    return placed.drop("_row", "_task", "_part", "_group", "_first", "_before")


def grow(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels of the trees from ``leaves`` (tree, at, n, digest): the same columns, and parts above the leaves.

    ``parts`` is the digests of a node's children one after another, and ``n`` the number of nodes that its
    tree has on the level.
    """
    levels = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        level = levels[-1].where("n > 1")
        slot = F.pmod("at", F.lit(fanout))
        run = level.where(slot == 0)
        for k in range(1, fanout):
            first = F.col("at").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("at") - k
            siblings = level.where(slot == k).select("tree", first.alias("at"), F.col("digest").alias(f"_{k}"))
            run = run.join(siblings, ["tree", "at"], "left")
        empty = F.lit(b"")
        parts = F.concat("digest", *[F.coalesce(f"_{k}", empty) for k in range(1, fanout)])
        up = run.select("tree", F.expr(f"at div {fanout}").alias("at"), F.ceil(F.col("n") / fanout).alias("n"), parts.alias("parts"))
        levels.append(stored(up.withColumn("digest", F.unhex(F.sha2(as_text(F.col("parts")), 256)))))
        most = -(-most // fanout)
    return levels


def ways_up(levels: list[DataFrame], fanout: int) -> DataFrame:
    """The lowest level with ``proof``: for each step up the node's slot, and the digests of its siblings."""
    below = None
    for depth in reversed(range(len(levels))):
        level = levels[depth]
        if below is None:
            below = level.withColumn("proof", F.array().cast(PROOF))
            continue
        above = below.select(
            "tree", F.col("at").alias("_above"), F.col("parts").alias("_parts"), F.col("proof").alias("_proof")
        )
        joined = level.withColumn("_above", F.expr(f"at div {fanout}")).join(above, ["tree", "_above"], "left")
        slot = F.pmod("at", F.lit(fanout)).cast("int")
        others = F.concat(F.substring("_parts", F.lit(1), slot * 32), F.substring("_parts", slot * 32 + 33, F.lit(32 * fanout)))
        step = F.array(F.struct(slot.alias("slot"), others.alias("others"))).cast(PROOF)
        proof = F.when(F.col("n") > 1, F.concat(step, "_proof")).otherwise(F.array().cast(PROOF))
        below = joined.withColumn("proof", proof).drop("_above", "_parts", "_proof")
        if depth and depth % 6 == 0:
            below = stored(below)  # keeps plans short
    return below


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest (text) and its proof."""

    def step(node: Column, s: Column) -> Column:
        left = F.substring(s["others"], F.lit(1), s["slot"] * 32)
        right = F.substring(s["others"], s["slot"] * 32 + 1, F.octet_length(s["others"]))
        return F.sha2(F.concat(as_text(left), node, as_text(right)), 256)

    return F.aggregate(proof, leaf, step)


def proof_text(proof: Column) -> Column:
    """All digests of a proof as text, from the leaf's siblings up to the root's children."""
    return F.array_join(F.transform(proof, lambda s: as_text(s["others"])), "")


def build_manifest(rows: DataFrame, digest: str, group: str, order: list[str], fanout: int = 2) -> DataFrame:
    """``rows`` with subroot (of the row's group), root and proof.

    ``digest`` names the column of leaf digests, as hexadecimal text. Groups are
    in ascending order, NULL first as a group of its own, and so are a group's
    rows by ``order``; rows equal in that are ordered by their digests. A group of
    one row has its leaf as subroot. A row with a NULL digest is an error of the
    caller's. Columns of ``rows`` named like the new ones are replaced. An empty table gives no rows.
    """
    kept = rows.drop("subroot", "root", "proof")
    leaves = kept.select(
        F.col(group).alias("group"),
        *[F.col(c).alias(f"by_{i}") for i, c in enumerate(order)],
        F.unhex(digest).alias("digest"),
        F.struct("*").alias("row"),
    )
    ranked = numbered(stored(leaves), "group", [*(f"by_{i}" for i in range(len(order))), "digest"])
    leaves = stored(ranked.select("tree", "at", "n", "digest", "row"))
    levels = grow(leaves.drop("row"), fanout)
    subroots = levels[0].where("n = 1").select("tree", "digest")
    for level in levels[1:]:
        subroots = subroots.union(level.where("n = 1").select("tree", "digest"))
    groups = numbered(
        stored(subroots.withColumnsRenamed({"tree": "group_tree"}).withColumn("all", F.lit(0))), "all", ["group_tree"]
    )
    groups = stored(groups.select("tree", "at", "n", "digest", "group_tree"))
    upper = grow(groups.drop("group_tree"), fanout)
    root = upper[-1].select(as_text(F.col("digest")).alias("root"))
    tops = ways_up([groups, *upper[1:]], fanout).select(
        F.col("group_tree").alias("tree"), as_text(F.col("digest")).alias("subroot"), F.col("proof").alias("_upper")
    )
    tops = stored(tops.withColumn("root", root.scalar()))
    found = ways_up([leaves, *levels[1:]], fanout).join(tops, "tree")
    return found.select("row.*", "subroot", "root", F.concat("proof", "_upper").alias("proof"))
