"""A Merkle tree over a corpus: one digest that vouches for every document.

Each document is a leaf, the digest of its fields. The leaves of a language, in order
of ``doc_id``, are joined in runs of ``ARITY``; the digest of a run is a node of the next
level, and so on up to the language's subroot. The subroots are joined likewise into the
root. A document is checked by folding: its digest as found now replaces the recorded
leaf, and the digests above it are computed anew from the recorded siblings. Any change
gives another root.

A parent's digest covers its children one after the other, so whatever lies left of a
replaced child need not be hashed again. Building a parent therefore keeps a copy of the
hash state before each child; folding resumes that copy with the replacement and the
siblings to its right.

The tree is built and folded in blocks of ``ARITY ** LEVELS`` leaves, each in one task.
What lies above them is a tree of their digests, thousands of times smaller, and is cut
into blocks in turn. Only digests are shuffled.

Leaves with equal ``doc_id`` are ordered by digest, those without one come first. Null
and empty fields differ. A null language is one of its own, before all others.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrylane.llm.text import stored
from ferrylane.operators.ordering import ordered_positions

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 8
LEVELS = 4
BLOCK = ARITY**LEVELS
_ALL = "all"  # the tree of the subroots
_NODE = "tree string, position long, height int, digest string"
_PATH = "array<struct<left: string, right: string>>"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Digest of the fields in a row: for each ``-`` if null, else its size in bytes, a colon and its value."""
    texts = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Subtree:
    """The nodes above some digests, with what it takes to replace one of them.

    ``slots`` holds for each level and node the hash state before it, and its siblings to
    the left and to the right, joined.
    """

    def __init__(self, digests: list[bytes], levels: int):
        self.slots = []
        for _ in range(levels):
            slots, parents = [], []
            for first in range(0, len(digests), ARITY):
                run, state = digests[first : first + ARITY], sha256()
                for k, digest in enumerate(run):
                    slots.append((state.copy(), b"".join(run[:k]), b"".join(run[k + 1 :])))
                    state.update(digest)
                parents.append(state.hexdigest().encode())
            self.slots.append(slots)
            digests = parents
        self.top = digests[0]

    def path(self, position: int) -> list[tuple]:
        """The slots from the digest at ``position`` upwards."""
        return [slots[position // ARITY**level] for level, slots in enumerate(self.slots)]


def fold(path: list[tuple], digest: bytes) -> bytes:
    """The digest at the end of ``path`` when ``digest`` stands at its start."""
    for before, _, right in path:
        state = before.copy()
        state.update(digest + right)
        digest = state.hexdigest().encode()
    return digest


def _digests(nodes: pa.Table) -> tuple[pa.Table, list[bytes], int]:
    """The nodes of a block in order, their digests, and how many levels of their tree the block spans."""
    nodes = nodes.sort_by("position")
    return nodes, [d.encode() for d in nodes.column("digest").to_pylist()], min(LEVELS, nodes.column("height")[0].as_py())


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("position") / BLOCK)).groupBy("tree", "block")


def tops_of_blocks(nodes: DataFrame) -> DataFrame:
    """The nodes ``LEVELS`` above ``nodes``, or the top of a tree that is not so high."""

    def join(key: tuple, own: pa.Table) -> pa.Table:
        own, digests, levels = _digests(own)
        height = own.column("height")[0].as_py() - levels
        return pa.table({"tree": [key[0].as_py()], "position": pa.array([key[1].as_py()], pa.int64()), "height": pa.array([height], pa.int32()), "digest": [Subtree(digests, levels).top.decode()]})

    return _blocks(nodes.select("tree", "position", "height", "digest")).applyInArrow(join, _NODE)


def number_nodes(nodes: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """``nodes`` with their ``position`` within ``tree`` from 0 and the tree's ``height``; also the greatest height."""
    ordered = ordered_positions(nodes, [F.col(c).asc_nulls_first() for c in ("tree", *order)], "place", kind="bigint")
    trees = stored(ordered.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("size")))
    largest = trees.agg(F.max("size")).first()[0] or 1
    powers = [ARITY**k for k in range(22) if ARITY**k < largest]
    height = sum((F.when(F.col("size") > p, 1).otherwise(0) for p in powers), F.lit(0)).cast("int")
    numbered = ordered.join(trees.withColumn("height", height), "tree").withColumn("position", F.col("place") - F.col("first"))
    return numbered.drop("place", "first", "size"), len(powers)


def climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, of the blocks of those, and so on, up to one node for each tree."""
    floors = [nodes]
    for _ in range(0, height, LEVELS):
        floors.append(stored(tops_of_blocks(floors[-1])))
    return floors


def paths_below(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``tree, position, path, subroot, root`` for each of ``nodes``, given the same for the tops of their blocks."""

    def extend(key: tuple, own: pa.Table, top: pa.Table) -> pa.Table:
        own, digests, levels = _digests(own)
        block, (top,) = Subtree(digests, levels), top.to_pylist()
        paths = [[{"left": left.decode(), "right": right.decode()} for _, left, right in block.path(k)] + top["path"] for k in range(len(digests))]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        same = {name: pa.array([top[name]] * len(own), pa.string()) for name in ("subroot", "root")}
        return pa.table({"tree": own.column("tree"), "position": own.column("position"), "path": pa.array(paths, kind), **same})

    tops = above.groupBy("tree", F.col("position").alias("block"))
    return _blocks(nodes.select("tree", "position", "height", "digest")).cogroup(tops).applyInArrow(extend, f"tree string, position long, path {_PATH}, subroot string, root string")


def descend(floors: list[DataFrame], top: DataFrame) -> DataFrame:
    """The paths of the lowest tops of blocks, from those of the highest."""
    for nodes in reversed(floors[1:-1]):
        top = paths_below(nodes, top)
    return top


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "lang") -> tuple[DataFrame, int]:
    """``tree, position, height, doc_id, digest`` of each document's leaf, stored, and the greatest height."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves, height = number_nodes(docs.select("doc_id", tree.alias("tree"), leaf_digest(fields).alias("digest")), ["doc_id", "digest"])
    return stored(leaves), height


def found_leaves(leaves: DataFrame, docs: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """``leaves`` with the digest ``found`` in ``docs`` for each.

    That is the recorded digest if a document of the same ``doc_id`` still has it, else
    the greatest that another one of this ``doc_id`` has, else null.
    """
    now = stored(docs.select(F.col("doc_id").alias("id"), leaf_digest(fields).alias("now")).distinct())
    same_id = F.col("doc_id").eqNullSafe(F.col("id"))
    known = now.withColumn("kept", F.lit(True))
    other = now.join(leaves.select("doc_id", "digest"), same_id & (F.col("now") == F.col("digest")), "left_anti").groupBy("id").agg(F.max("now").alias("other"))
    marked = leaves.join(known, same_id & (F.col("digest") == F.col("now")), "left").drop("id", "now")
    return marked.join(other, same_id, "left").withColumn("found", F.when(F.col("kept"), F.col("digest")).otherwise(F.col("other"))).drop("id", "kept", "other")


def verify_documents(recorded: DataFrame, docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "lang") -> DataFrame:
    """Check ``docs`` against the tree over ``recorded``: one row per recorded document.

    Returns ``doc_id, leaf, subroot, root``, the digest of all siblings on the way up
    (``proof_sha256``), the root that follows from the document as found in ``docs``
    (``folded_root``, null if it is gone), and whether that is the recorded root.
    """
    leaves, height = build_manifest(recorded, fields, group)
    floors = climb(leaves, height)
    if height == 0:  # every tree is a single leaf
        floors.append(leaves.select("tree", "position", "height", "digest"))
    subroots = floors[-1].select(F.lit(_ALL).alias("tree"), F.col("tree").alias("name"), "digest")
    named, top_height = number_nodes(subroots, ["name"])
    top_floors = climb(stored(named), top_height)
    none = F.array().cast(_PATH)
    root = top_floors[-1].select("tree", "position", none.alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    to_root = paths_below(top_floors[0], descend(top_floors, root)) if top_height else root
    own = named.select(F.col("name").alias("tree"), "position", "digest")
    tops = to_root.drop("tree", "subroot").join(own, "position").select("tree", F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"), "root")
    above = descend(floors, tops)

    def check(key: tuple, own: pa.Table, top: pa.Table) -> pa.Table:
        own, digests, levels = _digests(own)
        block, (top,) = Subtree(digests, levels), top.to_pylist()
        upper = [(sha256(x["left"].encode()), x["left"].encode(), x["right"].encode()) for x in top["path"]]
        proofs, folded = [], []
        for k, found in enumerate(own.column("found").to_pylist()):
            path = block.path(k) + upper
            proofs.append(sha256(b"".join(part for _, left, right in path for part in (left, right))).hexdigest())
            folded.append(None if found is None else fold(path, found.encode()).decode())
        same = {name: pa.array([top[name]] * len(own), pa.string()) for name in ("subroot", "root")}
        return pa.table({"doc_id": own.column("doc_id"), "leaf": own.column("digest"), **same, "proof_sha256": proofs, "folded_root": pa.array(folded, pa.string())})

    tops = above.groupBy("tree", F.col("position").alias("block"))
    leaves = found_leaves(leaves, docs, fields).withColumn("doc_id", F.col("doc_id").cast("long"))
    checked = _blocks(leaves).cogroup(tops).applyInArrow(check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
