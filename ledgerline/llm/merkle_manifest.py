"""A Merkle manifest of a table: one root digest that vouches for every row, and a witness for each row.

Each row's digest is a leaf.  The leaves of a group, in key order, form a tree in which every ``FANOUT``
neighbours are hashed into their parent; the groups' roots, in group order, form the tree above them.

Trees are built in rounds.  A round deals the nodes of each tree into aligned blocks of ``BLOCK``, which separate tasks
work on.  In a block, nodes are appended one by one (``Witnesses``): a node's witness starts when the run it stands in
is complete, and grows with each larger run that is completed around it.  The blocks' roots are the nodes that the
next round appends.  So a tree of any size takes a few rounds, each 256 times smaller than the one before, and no
task sees more than one block of a group at a time, however many rows the group has.

On the way back, each block gets the rest of its witness from the block above, until every row has all of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.operators.joins import balanced_join
from ledgerline.operators.ordering import with_ordinal
from ledgerline.session import scratch_path

FANOUT = 16
BLOCK = FANOUT ** 2
_DIGITS = 64

#: A step of a witness: where a node stands in its run, and the digests of the others in the run, end to end.
Step = tuple[int, str]
_WITNESS = "array<struct<place:int,others:string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(node: str, witness: Sequence[Step]) -> str:
    """The root that a node and its witness lead to."""
    for place, others in witness:
        node = digest(others[:place * _DIGITS] + node + others[place * _DIGITS:])
    return node


class Witnesses:
    """A tree that grows by appending nodes; ``witness`` holds the steps known so far for each of them."""

    def __init__(self) -> None:
        self.witness: list[list[Step]] = []
        #: For each level, the nodes of the run that is still open: digest, first and last node (end exclusive).
        self.open: list[list[tuple[str, int, int]]] = []

    def append(self, node: str) -> None:
        self.witness.append([])
        self._place(0, (node, len(self.witness) - 1, len(self.witness)))

    def _place(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Hash an open run into its parent and extend the witnesses of all nodes below it."""
        run, self.open[level] = self.open[level], []
        digests = [node for node, _, _ in run]
        for place, (_, first, last) in enumerate(run):
            step = (place, "".join(digests[:place] + digests[place + 1:]))
            for witness in self.witness[first:last]:
                witness.append(step)
        self._place(level + 1, (digest("".join(digests)), run[0][1], run[-1][2]))

    def close(self, levels: int) -> str:
        """Complete the runs that are still open on the lowest ``levels`` levels and return the root there."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]


def levels_in_block(total: int) -> int:
    """How many levels a block of a tree with ``total`` nodes has: up to the tree's root, or to the block's."""
    levels = 0
    while total > 1 and FANOUT ** levels < BLOCK:
        total, levels = -(-total // FANOUT), levels + 1
    return levels


def grow(nodes: Sequence[str], total: int) -> tuple[str, list[list[Step]]]:
    """The root of a block of a tree with ``total`` nodes, and the witness of each of the block's nodes."""
    tree = Witnesses()
    for node in nodes:
        tree.append(node)
    return tree.close(levels_in_block(total)), tree.witness


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values in lowercase hex: each as its UTF-8 length, a colon and its text, or ``-`` for NULL."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _blocks(nodes: DataFrame, folder: str) -> DataFrame:
    """Deal nodes (tree, place, total, digest and other columns) into blocks, and store each with its root.

    A block never has more than ``BLOCK`` nodes, so its list is small.
    """
    others = [c for c in nodes.columns if c not in ("tree", "total")]
    dealt = (nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
             .agg(F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("place", *[c for c in others if c != "place"]))).alias("nodes")))
    schema = StructType([*dealt.schema.fields, StructField("root", StringType())])

    def add_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, totals = batch.column("nodes"), batch.column("total").to_pylist()
            digests = pa.ListArray.from_arrays(lists.offsets, lists.values.field("digest")).to_pylist()
            roots = [grow(nodes, total)[0] for nodes, total in zip(digests, totals, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(roots, pa.string())], names=schema.names)
    dealt.mapInArrow(add_roots, schema).write.parquet(folder)
    return nodes.sparkSession.read.parquet(folder)


def _rounds(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The blocks of all rounds, from the given nodes up to one node for each tree."""
    rounds = []
    while True:
        rounds.append(_blocks(nodes, f"{folder}/{len(rounds)}"))
        nodes = _roots(rounds[-1])
        if not (nodes.agg(F.max("total")).first()[0] or 0) > 1:
            return rounds


def _roots(blocks: DataFrame) -> DataFrame:
    """The blocks' roots as the nodes of the next round; ``below`` names the block that each stands for."""
    return blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("root").alias("digest"),
                         F.struct("tree", "block").alias("below"))


def _hand_down(blocks: DataFrame, above: DataFrame, name_groups: bool = False) -> DataFrame:
    """For each node of the given blocks, the block below it, its group's root and the whole witness.

    ``above`` has the same for the given blocks themselves.  With ``name_groups`` the nodes are the groups' roots.
    """
    schema = f"tree string, block long, subroot string, witness {_WITNESS}"
    types = [pa.string(), pa.int64(), pa.string(), pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(len(batch)):
                row = batch.slice(number, 1).to_pylist()[0]
                _, found = grow([node["digest"] for node in row["nodes"]], row["total"])
                rows = [(node["below"]["tree"], node["below"]["block"], node["digest"] if name_groups else row["subroot"],
                         [{"place": place, "others": others} for place, others in own] + row["witness"])
                        for node, own in zip(row["nodes"], found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 names=["tree", "block", "subroot", "witness"])
    return _meet(blocks, above).mapInArrow(extend, schema)


def _meet(blocks: DataFrame, above: DataFrame) -> DataFrame:
    above = above.withColumnsRenamed({"tree": "_tree", "block": "_block"})
    return blocks.join(above, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_block"))).drop("_tree", "_block")


def manifest(documents: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "source",
             received: Mapping[str, str] | None = None) -> DataFrame:
    """The digests of every row and whether its received copy is the one that the root vouches for.

    ``columns`` are the values that count.  ``received`` names, for some of them, the column with the value of a copy
    to check; without it the rows themselves are checked.  Returns the key and

    - ``leaf``: the row's digest; ``subroot``: its group's root; ``root``: that of the whole table,
    - ``proof_sha256``: the digest of the row's witness, the digests of its neighbours up to the root,
    - ``folded_root``: the root that the received row and the witness lead to, and ``verified``: whether it is ``root``.

    A NULL group is a group of its own and comes first, as do NULL keys.  Rows with equal keys are ordered by their
    digests; every one of them has its leaf.  An empty table gives no rows.
    """
    spark, folder = documents.sparkSession, scratch_path(documents.sparkSession, "manifest")
    copies = [(received or {}).get(c, c) for c in columns]
    # Ordering reads the rows several times, so only their digests are stored and ordered.
    (documents.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree"), F.col(key).alias("key"),
                      row_digest(columns).alias("digest"), row_digest(copies).alias("copy"))
     .write.parquet(f"{folder}/leaves"))
    leaves = with_ordinal(spark.read.parquet(f"{folder}/leaves"), "place", [F.col("tree").asc(), F.col("key").asc_nulls_first(), F.col("digest").asc()])
    trees = leaves.groupBy(F.col("tree").alias("_tree")).agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("total"))
    placed = balanced_join(leaves, trees, ["tree"], ["_tree"], "inner").withColumn("place", F.col("place") - F.col("_first")).drop("_first", "_tree")
    rounds = _rounds(placed, f"{folder}/groups")

    groups = with_ordinal(_roots(rounds[-1]).drop("place", "total"), "place", [F.col("tree").asc()])
    count = groups.count()
    upper = _rounds(groups.withColumns({"tree": F.lit(""), "place": F.col("place") - 1, "total": F.lit(count).cast("long")}), f"{folder}/table")

    top = upper[-1].select("root").first()
    above = upper[-1].select("tree", "block", F.lit(None).cast("string").alias("subroot"), F.array().cast(_WITNESS).alias("witness"))
    for blocks in reversed(upper):
        above = _hand_down(blocks, above, name_groups=blocks is upper[0])
    for blocks in reversed(rounds[1:]):
        above = _hand_down(blocks, above)
    return _judge(_meet(rounds[0], above), top["root"] if top else "", documents.schema[key].dataType.simpleString()).withColumnRenamed("key", key)


def _judge(blocks: DataFrame, root: str, key_type: str) -> DataFrame:
    """One row for each leaf of the blocks, which carry the rest of its witness."""
    schema = f"key {key_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes, total, subroot, upper in zip(*(batch.column(c) for c in ("nodes", "total", "subroot", "witness")), strict=True):
                leaves = nodes.values
                digests, rest = leaves.field("digest").to_pylist(), [(step["place"], step["others"]) for step in upper.as_py()]
                witnesses = [own + rest for own in grow(digests, total.as_py())[1]]
                folded = [fold(copy, witness) for copy, witness in zip(leaves.field("copy").to_pylist(), witnesses, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [leaves.field("key"), pa.array(digests), pa.repeat(subroot, len(leaves)), pa.repeat(root, len(leaves)),
                     pa.array([digest("".join(others for _, others in witness)) for witness in witnesses]),
                     pa.array(folded), pa.array([found == root for found in folded])],
                    names=["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])
    return blocks.mapInArrow(judge, schema)
