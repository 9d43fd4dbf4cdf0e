"""A Merkle tree over the records of a dataset, kept as a log of its nodes, with a proof for every record.

The records of each partition value form a tree, and the roots of these trees, in
the order of the values, form one more. Nodes are written in the order in which
they are complete (postorder). The node that ends a subtree over the leaves up to
number ``x`` is complete after ``2x - popcount(x)`` other leaves and nodes and its own
lower levels. So the place of every node in the log follows from its leaves
alone, and a proof finds its siblings by their places.

Every builder takes an aligned block of nodes and stops at the node above all of
them; those nodes are the next round's leaves. So a tree of any size is built from
groups of bounded size, and all siblings of a block stand in the block's own part
of the log.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.workspace import join_path, materialize, new_run_folder

#: Levels of a tree that one builder covers: it holds 4096 nodes and what is built on them.
LEVELS = 12
_PATH = "array<struct<before: string, after: string>>"


def record_digest(*values: Column) -> Column:
    """Hex SHA-256 of a record: each value as its number of UTF-8 bytes, a colon and the value, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def log_place(last_leaf: int, level: int) -> int:
    """Place in the log (from 0) of the node of ``level`` whose last leaf is number ``last_leaf``."""
    return 2 * last_leaf - last_leaf.bit_count() + level


def numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with a gapless ``number`` from 0 in the given order, whatever their count.

    Rows are dealt by range and numbered where they lie; what comes before each range is
    added from a table with one row per range.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = materialize(placed, folder).withColumn("range", F.shiftright("place", 33))
    before = F.sum("rows").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = placed.groupBy("range").agg(F.count("*").alias("rows")).select("range", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.col("place").bitwiseAND((1 << 33) - 1) + F.col("before")
    return placed.join(ranges, "range").withColumn("number", number).drop("place", "range", "before")


def _completed(first: int, digests: list[str], last_leaf: int, levels: int) -> Iterator[tuple[int, int, str]]:
    """``(level, number, digest)`` of all nodes over consecutive leaves, in the order in which they are complete."""
    waiting = []
    for leaf, digest in enumerate(digests, first):
        number, level = leaf, 0
        yield level, number, digest
        while level < levels:
            if number & 1:
                digest = sha256((waiting.pop() + digest).encode()).hexdigest()
            elif leaf == last_leaf:
                digest = sha256(digest.encode()).hexdigest()
            else:
                waiting.append(digest)
                break
            number, level = number >> 1, level + 1
            yield level, number, digest


def _written(block: pa.Table, base: int, levels: int) -> pa.Table:
    """Log entries of one aligned block of nodes, all of level ``base`` of one tree."""
    block = block.sort_by("number")
    tree, leaves = block["tree"][0].as_py(), block["leaves"][0].as_py()
    height, numbers = (leaves - 1).bit_length(), block["number"]
    last = (leaves - 1) >> base
    entries = []
    for level, number, digest in _completed(numbers[0].as_py(), block["digest"].to_pylist(), last, min(levels, height - base)):
        if level or not base:  # what a later round builds on is in the log already
            last_leaf = min((number + 1) << (base + level), leaves) - 1
            entries.append((log_place(last_leaf, base + level), base + level, number, digest, base + level == height))
    place, level, number, digest, root = map(list, zip(*entries, strict=True))
    first = numbers[0].as_py()
    return pa.table({
        "tree": pa.array([tree] * len(entries), pa.int64()),
        "leaves": pa.array([leaves] * len(entries), pa.int64()),
        "block": pa.array([first >> levels] * len(entries), pa.int64()),
        "place": pa.array(place, pa.int64()),
        "level": pa.array(level, pa.int32()),
        "number": pa.array(number, pa.int64()),
        "digest": pa.array(digest, pa.string()),
        "root": pa.array(root, pa.bool_()),
        "item": block["item"].combine_chunks().take(pa.array([n - first if not x else None for n, x in zip(number, level, strict=True)], pa.int64())),
    })


def _writer(base: int, levels: int) -> Callable[[pa.Table], pa.Table]:
    return lambda block: _written(block, base, levels)


def _prover(base: int, levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda block, above: _proved(block, above, base, levels)


def build(leaves: DataFrame, folder: str, levels: int = LEVELS) -> list[DataFrame]:
    """The log of the trees over ``leaves``, in as many parts as rounds were needed.

    ``leaves`` has ``tree``, ``leaves`` (the tree's number of them), ``number`` (from 0),
    ``digest`` and ``item``, which stays with the leaf.
    """
    item = leaves.schema["item"].dataType.simpleString()
    schema = f"tree bigint, leaves bigint, block bigint, place bigint, level int, number bigint, digest string, root boolean, item {item}"
    most = leaves.agg(F.max("leaves")).first()[0] or 1
    nodes, log = leaves, []
    for base in range(0, max(1, (most - 1).bit_length()), levels):
        blocks = nodes.select("tree", "leaves", "number", "digest", "item").groupBy("tree", F.shiftright("number", levels).alias("block"))
        log.append(materialize(blocks.applyInArrow(_writer(base, levels), schema), join_path(folder, f"log-{base}")))
        nodes = log[-1].where((F.col("level") == base + levels) & ~F.col("root"))
    return log


def _proved(block: pa.Table, above: pa.Table, base: int, levels: int) -> pa.Table:
    """The way from each node of level ``base`` in a block to the top: its siblings, found by their places in the log."""
    entries = dict(zip(block["place"].to_pylist(), block["digest"].to_pylist(), strict=True))
    nodes = block.filter(pc.equal(block["level"], base))
    leaves = block["leaves"][0].as_py()
    height = (leaves - 1).bit_length()
    rest = above["path"][0].as_py()
    paths = []
    for node in nodes["number"].to_pylist():
        path = []
        for level in range(base, min(base + levels, height)):
            sibling = node ^ 1
            found = sibling << level < leaves
            digest = entries[log_place(min((sibling + 1) << level, leaves) - 1, level)] if found else ""
            path.append({"before": digest, "after": ""} if node & 1 else {"before": "", "after": digest})
            node >>= 1
        paths.append(path + rest)
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return nodes.select(["tree", "number", "digest", "item"]).append_column("path", pa.array(paths, kind))


def prove(log: list[DataFrame], above: DataFrame, folder: str, levels: int = LEVELS) -> DataFrame:
    """``tree``, ``number``, ``digest``, ``item`` and ``path`` of every leaf.

    ``path`` lists, level by level, the digests before and after the node, both empty
    where it is alone. ``above`` has the ``path`` to add for each ``tree``, and its number of ``leaves``.
    """
    item = log[0].schema["item"].dataType.simpleString()
    digits = F.length(F.bin(F.col("leaves") - 1))
    starts = above.select("tree", F.lit(0).cast("bigint").alias("block"), "path", F.floor((digits - 1) / levels).alias("round"))
    upper = None
    for number in reversed(range(len(log))):
        base = number * levels
        entries = log[number]
        if number:
            lower = log[number - 1].where((F.col("level") == base) & ~F.col("root"))
            entries = entries.unionByName(lower.withColumn("block", F.shiftright("number", levels)))
        ways = starts.where(F.col("round") == number).drop("round")
        ways = ways if upper is None else ways.unionByName(upper.select("tree", F.col("number").alias("block"), "path"))
        proved = entries.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInArrow(
            _prover(base, levels), f"tree bigint, number bigint, digest string, item {item}, path {_PATH}"
        )
        upper = materialize(proved, join_path(folder, f"paths-{base}")) if number else proved
    return upper


def prove_records(
    records: DataFrame, partition: str, key: str, digest: Column, claimed: Column | None = None, levels: int = LEVELS
) -> DataFrame:
    """One row per record: its key, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``digest`` stands for a record in the tree, see ``record_digest``. Each value of
    ``partition`` has a tree over its records in the order of ``key``; their roots (``subroot``),
    nulls first, then by UTF-8 bytes, form the tree that ends in ``root``. Two neighbours
    become the hash of both digests; one that is left over, the hash of its own.

    ``proof_sha256`` is the hash of all siblings on the way to the root. ``folded_root`` is what
    these siblings and ``claimed`` (default: the digest itself) lead to, and ``verified`` tells
    whether that is the root.

    Null keys come first. Repeated keys are told apart by their digests; equal records are
    leaves of their own. Without records there are no rows. Other columns are ignored.
    """
    folder = new_run_folder(records.sparkSession, "merkle_manifest")
    held = digest if claimed is None else F.coalesce(claimed, digest)
    leaf = records.select(
        F.col(partition).alias("value"), F.col(key).alias("key"), digest.alias("digest"), held.alias("claimed"), F.monotonically_increasing_id().alias("row")
    )
    ordered = numbered(materialize(leaf, join_path(folder, "records")), ["value", "key", "digest", "row"], join_path(folder, "ordered"))
    trees = ordered.groupBy("value").agg(F.min("number").alias("tree"), F.count("*").alias("leaves"))
    trees = materialize(trees, join_path(folder, "trees"))
    own_tree = ordered.join(trees.withColumnRenamed("value", "of"), F.col("value").eqNullSafe(F.col("of")))
    leaves = own_tree.select("tree", "leaves", (F.col("number") - F.col("tree")).alias("number"), "digest", F.struct("key", "claimed").alias("item"))
    log = build(leaves, join_path(folder, "records-log"), levels)

    roots = log[0].where("root")
    for part in log[1:]:
        roots = roots.unionByName(part.where("root"))
    subroots = materialize(roots.select(F.col("tree").alias("of"), F.col("leaves").alias("size"), "digest"), join_path(folder, "subroots"))
    count = subroots.count()
    top_leaves = numbered(subroots, ["of"], join_path(folder, "subroots-ordered")).select(
        F.lit(0).cast("bigint").alias("tree"), F.lit(count).cast("bigint").alias("leaves"), "number", "digest", F.struct("of", "size").alias("item")
    )
    top_log = build(top_leaves, join_path(folder, "top-log"), levels)
    root = top_log[-1].where("root").first()
    nothing = top_log[-1].where("root").select("tree", "leaves", F.array().cast(_PATH).alias("path"))
    tops = materialize(prove(top_log, nothing, join_path(folder, "top"), levels), join_path(folder, "tops"))
    above = tops.select(F.col("item.of").alias("tree"), F.col("item.size").alias("leaves"), "path", F.col("digest").alias("subroot"))

    proved = prove(log, above, join_path(folder, "proofs"), levels).join(above.select("tree", "subroot"), "tree")
    siblings = F.array_join(F.transform("path", lambda at: F.concat(at["before"], at["after"])), "")
    folded = F.aggregate("path", F.col("item.claimed"), lambda below, at: F.sha2(F.concat(at["before"], below, at["after"]).cast("binary"), 256))
    return proved.select(
        F.col("item.key").alias(key), F.col("digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).cast("string").alias("root"),
        F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
