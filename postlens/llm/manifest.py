"""A Merkle manifest: one hash for a whole collection, and a short proof for every document that it belongs to it.

Each group of documents (say, a language) is a hash tree over its rows in key order; the groups' roots form one more
tree. A tree is cut into aligned blocks of leaves. A block hashes its own part and is then left with one hash. The blocks
then run a butterfly exchange: in each round those that differ in one digit of their number swap the roots of what they
have covered so far, and each hashes the common ancestor for itself. After as many rounds as the number has digits, every
block holds the root and all upper siblings of its leaves; nothing has to be handed down the tree again.

Hashes are SHA-256. Inputs are joined without a separator, digests as lower-case hexadecimal text.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.graph import saved
from postlens.operators.ranking import ranked

#: Leaves of a block at most; a power of the fanout is taken.
BLOCK_LEAVES = 4096
#: Siblings of one level: digests joined together, those on the left and those on the right.
_STEPS = "array<struct<before: binary, after: binary>>"


def leaf_hash(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text; a null as a dash."""
    def told(x: Column) -> Column:
        text = x.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(told, fields)), 256)


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda now, step: F.sha2(F.concat(_text(step["before"]), now, _text(step["after"])), 256))


def proof_hash(proof: Column) -> Column:
    """One digest for all siblings of a proof, level by level from the leaf, left to right."""
    steps = F.transform(proof, lambda step: F.concat(_text(step["before"]), _text(step["after"])))
    return F.sha2(F.array_join(steps, ""), 256)


def _parent(children: Sequence[bytes]) -> bytes:
    return sha256("".join(x.hex() for x in children).encode()).digest()


def _lower_trees(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Add to each leaf (tree, block, n_blocks, place, leaf) its siblings within the block, and the block's root."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        nodes = [bytes.fromhex(x) for x in table["leaf"].to_pylist()]
        several = table["n_blocks"][0].as_py() > 1  # else the tree ends within this block
        paths: list[list[dict]] = [[] for _ in nodes]
        level = 0
        while level < levels if several else len(nodes) > 1:
            width = fanout**level
            for i, path in enumerate(paths):
                at = i // width
                first = at - at % fanout
                path.append({"before": b"".join(nodes[first:at]), "after": b"".join(nodes[at + 1:first + fanout])})
            nodes = [_parent(nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
            level += 1
        kind = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
        return (table.append_column("block_root", pa.array(nodes * len(paths), pa.binary()))
                .append_column("steps", pa.array(paths, kind)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema) + f", block_root binary, steps {_STEPS}"
    return leaves.groupBy("tree", "block").applyInArrow(run, schema)


def _exchanged(blocks: DataFrame, fanout: int) -> DataFrame:
    """Butterfly exchange over (tree, block, n_blocks, root): adds upper, the siblings above each block."""
    state = saved(blocks.withColumn("upper", F.array().cast(_STEPS)))
    most = state.agg(F.max("n_blocks")).first()[0] or 1
    width = 1  # blocks that each root covers
    while width < most:
        own = F.floor(F.col("block") / width)
        digit = own % fanout
        # A sibling's root is held by all blocks under it. Each asks another one, so that the requests spread.
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(fanout - 1).cast("long")))
        wanted = (state.where(F.col("n_blocks") > width)
                  .select("tree", "block", "n_blocks", digit.alias("digit"), (own - digit).alias("first"), other.alias("other"))
                  .withColumn("start", (F.col("first") + F.col("other")) * width).where("other != digit and start < n_blocks")
                  .withColumn("partner", F.col("start") + F.col("block") % F.least(F.lit(width), F.col("n_blocks") - F.col("start"))))
        held = state.select(F.col("tree").alias("t"), F.col("block").alias("partner"), F.col("root").alias("given"))
        swapped = (wanted.join(held, (wanted["tree"] == held["t"]) & (wanted["partner"] == held["partner"]))
                   .groupBy("tree", "block").agg(
                       F.array_sort(F.collect_list(F.struct("other", "digit", "given"))).alias("given")))
        joined = state.join(swapped, ["tree", "block"], "left")
        side = {name: F.aggregate(F.filter(F.coalesce("given", F.array().cast("array<struct<other: long, digit: long, given: binary>>")),
                                           test), F.lit(b""), lambda a, x: F.concat(a, x["given"]))
                for name, test in (("before", lambda x: x["other"] < x["digit"]), ("after", lambda x: x["other"] > x["digit"]))}
        step = F.struct(*(c.alias(name) for name, c in side.items()))
        above = F.unhex(F.sha2(F.concat(_text(F.col("step.before")), _text(F.col("root")), _text(F.col("step.after"))), 256))
        takes_part = F.col("n_blocks") > width
        state = saved(joined.withColumn("step", step).select(
            "tree", "block", "n_blocks", F.when(takes_part, above).otherwise(F.col("root")).alias("root"),
            F.when(takes_part, F.concat("upper", F.array("step"))).otherwise(F.col("upper")).alias("upper")))
        width *= fanout
    return state


def _proved(leaves: DataFrame, fanout: int, block_leaves: int) -> DataFrame:
    """Add root and proof to leaves (tree, place from 0, leaf), each tree on its own."""
    levels = 1
    while fanout ** (levels + 1) <= block_leaves:
        levels += 1
    size = fanout**levels
    trees = saved(leaves.groupBy("tree").agg(F.floor((F.count(F.lit(1)) + size - 1) / size).alias("n_blocks")))
    # Dealt out by block, so that a tree with most of the leaves is spread over tasks.
    placed = leaves.join(trees, "tree").withColumn("block", F.floor(F.col("place") / size)).repartition("tree", "block")
    lower = saved(_lower_trees(placed, fanout, levels))
    blocks = lower.where(F.col("place") % size == 0).select("tree", "block", "n_blocks", F.col("block_root").alias("root"))
    upper = _exchanged(blocks, fanout).select("tree", "block", "root", "upper")
    return (lower.join(upper, ["tree", "block"]).withColumn("proof", F.concat("steps", "upper"))
            .drop("block", "n_blocks", "block_root", "steps", "upper"))


def proved(docs: DataFrame, fields: Sequence[str], group: str = "lang", key: str = "doc_id", carry: dict[str, Column] | None = None,
           fanout: int = 2, block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """One row for each row of docs: key, leaf, subroot (its group's), root (the collection's) and proof.

    A leaf is the digest of the fields. Groups are ordered by name, null first, the rows of a group by key, null first,
    and equal keys by leaf, so equal rows may stand in either order. While several nodes are left, every `fanout`
    neighbours are hashed into one; the last ones may be fewer, down to one. proof lists the siblings of each level as
    digests joined together, `before` and `after`, up to the root: see folded. carry adds columns computed from docs, by
    name. An empty table gives no rows.
    """
    carry = carry or {}
    hashed = saved(docs.select(F.col(key).alias("key"), F.col(group).cast("string").alias("group"),
                               leaf_hash([F.col(f"`{c}`") for c in fields]).alias("leaf"),
                               F.struct(F.lit(1).alias("_"), *(c.alias(name) for name, c in carry.items())).alias("carried")))
    order = ranked(hashed, "group", "key", "leaf")
    groups = order.groupBy("group").agg(F.min("rank").alias("first"))
    groups = saved(ranked(groups, "group", name="tree"))
    own = groups.select(F.col("group").alias("g"), "first", "tree")
    leaves = (order.join(own, F.col("group").eqNullSafe(F.col("g")))
              .select("tree", (F.col("rank") - F.col("first")).alias("place"), "key", "leaf", "carried"))
    found = _proved(leaves, fanout, block_leaves).withColumnRenamed("root", "subroot")
    subroots = saved(found.where("place = 0").select(
        F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), _text(F.col("subroot")).alias("leaf")))
    top = _proved(subroots, fanout, block_leaves)
    top = saved(top.select((F.col("place") + 1).alias("tree"), "root", F.col("proof").alias("rest")))
    return (found.join(top, "tree")
            .select(F.col("key").alias(key), "leaf", _text(F.col("subroot")).alias("subroot"), _text(F.col("root")).alias("root"),
                    F.concat("proof", "rest").alias("proof"), *(F.col(f"carried.{name}") for name in carry)))
