"""A Merkle manifest of a document table, with a witness for every document.

The digests of a group's documents are appended to its tree in order of their
ids. A task appends an aligned block of them: leaves wait in open subtrees, each
with a partial witness, and whenever a sibling subtree is complete the witnesses
on both sides grow by the other's digest. Blocks are of one height, so their
roots are appended to the same tree in turn, block by block, until one digest is
left; the groups' digests then go into a last tree. Witnesses are put together on
the way back, inside the tasks that fold or digest them.

A node is the SHA-256 of its one or two children, all digests in lowercase
hexadecimal. A witness lists ``(side, digest)`` from the leaf to the root:
``left`` or ``right`` for a sibling there, ``none`` where a node has none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillcraft.llm.common import small_or_plain
from tillcraft.llm.components import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_HEIGHT = 12
STEP = "struct<side: string, digest: string>"


def digest_of(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def fold(leaf: str, witness: Sequence[dict]) -> str:
    """The root that a leaf leads to by its witness."""
    for step in witness:
        if step["side"] == "left":
            leaf = digest_of(step["digest"], leaf)
        elif step["side"] == "right":
            leaf = digest_of(leaf, step["digest"])
        else:
            leaf = digest_of(leaf)
    return leaf


class OpenSubtrees:
    """Subtrees that wait for a sibling, the tallest first.

    Each has its height, its digest and the witnesses of its leaves, which grow
    with every subtree that is completed.
    """

    def __init__(self):
        self.open: list[tuple[int, str, list[list[dict]]]] = []

    def append(self, leaf: str) -> list[dict]:
        """Add a leaf; returns its witness, which later appends extend."""
        witness: list[dict] = []
        self.open.append((0, leaf, [witness]))
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            self._join()
        return witness

    def close(self, height: int) -> str:
        """Complete the tree up to ``height`` and return its digest."""
        while len(self.open) > 1 or self.open[0][0] < height:
            if len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
                self._join()
            else:
                level, digest, witnesses = self.open.pop()
                for witness in witnesses:
                    witness.append({"side": "none", "digest": None})
                self.open.append((level + 1, digest_of(digest), witnesses))
        return self.open[0][1]

    def _join(self) -> None:
        height, right, later = self.open.pop()
        _, left, earlier = self.open.pop()
        for witness in earlier:
            witness.append({"side": "right", "digest": right})
        for witness in later:
            witness.append({"side": "left", "digest": left})
        self.open.append((height + 1, digest_of(left, right), earlier + later))


def grow(digests: Sequence[str], total: int, block: int) -> tuple[str, list[list[dict]]]:
    """Append one block of a level with ``total`` nodes: its root and witnesses."""
    subtrees = OpenSubtrees()
    witnesses = [subtrees.append(d) for d in digests]
    return subtrees.close(min((total - 1).bit_length(), block)), witnesses


def leaf_digest(**changed: Column) -> Column:
    """The digest of a row's fields, each as its length in bytes and its value."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def in_order(leaves: DataFrame) -> DataFrame:
    """Leaves with ``place`` (from 0 within their ``tree``) and ``total``.

    They are sorted across tasks, and the sizes of earlier tasks' parts are added.
    """
    ranged = (leaves.repartitionByRange("tree", "doc_id", "digest").sortWithinPartitions("tree", "doc_id", "digest")
              .withColumn("row", F.monotonically_increasing_id()))
    ranged = written(ranged.withColumn("part", F.shiftright("row", 33)), "ordered-leaves")
    sizes = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(sizes.select("tree", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                                  F.sum("n").over(tree).alias("total")), "tree-parts")
    return (ranged.join(small_or_plain(starts), ["tree", "part"])
            .withColumn("place", F.col("row") - F.col("first") + F.col("before")).drop("row", "part", "first", "before"))


def block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """The next level: the root of each block of 2^height nodes."""
    def roots(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        total = table["total"][0].as_py()
        digest, _ = grow(table["digest"].to_pylist(), total, height)
        return pa.table({"tree": table["tree"][:1], "place": table["block"][:1],
                         "total": pa.array([-(-total >> height)]), "digest": [digest]})

    return (nodes.select("tree", "place", "total", "digest", F.shiftright("place", height).alias("block"))
            .groupBy("tree", "block").applyInArrow(roots, "tree string, place long, total long, digest string"))


def with_witnesses(nodes: DataFrame, above: DataFrame, height: int, schema: str,
                   make: Callable[[dict, list[dict], dict], dict]) -> DataFrame:
    """Apply ``make`` to each node with its witness up to the root.

    ``above`` holds, for the root of each block (``tree``, ``block``), the rest of
    the way (``witness``). ``make`` takes the node, its witness, and that row.
    """
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, up = left.sort_by("place").to_pylist(), right.to_pylist()[0]
        _, witnesses = grow([r["digest"] for r in rows], rows[0]["total"], height)
        return pa.Table.from_pylist([make(r, w + up["witness"], up) for r, w in zip(rows, witnesses)], schema=fields)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return (nodes.withColumn("block", F.shiftright("place", height)).groupBy("tree", "block")
            .cogroup(above.groupBy("tree", "block")).applyInArrow(run, schema))


def build_manifest(docs: DataFrame, schema: str, make: Callable[[dict, list[dict], dict], dict],
                   group: str = "lang", height: int = BLOCK_HEIGHT, **extra: Column) -> DataFrame:
    """Build the trees of ``docs`` and apply ``make`` to every document.

    ``make`` gets the row (``doc_id``, ``digest`` and the ``extra`` columns), its
    witness, and a row with the ``subroot`` of its group and the ``root`` of all.
    Groups are ordered by name, null first, and documents by id. No task holds
    more than 2^height nodes of a tree. Without documents there is no tree and no row.
    """
    # A null group sorts before all others, the empty name included.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    leaves = written(docs.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest"),
                                 *(c.alias(n) for n, c in extra.items())), "leaves")
    below = []
    level = written(in_order(leaves), "leaves-in-trees")
    while True:
        below.append(level)
        level = written(block_roots(level, height), "block-roots")
        if level.where("total > 1").isEmpty():
            break
    subroots = level.select("tree", F.col("digest").alias("subroot"))
    top = [written(in_order(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("doc_id"), F.col("subroot").alias("digest"))),
                   "subroots")]
    while True:
        level = written(block_roots(top[-1], height), "top-roots")
        if level.where("total > 1").isEmpty():
            break
        top.append(level)
    way = "tree string, block long, witness array<struct<side: string, digest: string>>, subroot string, root string"
    above = level.select("tree", F.col("place").alias("block"), F.array().cast(f"array<{STEP}>").alias("witness"),
                         F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))

    def descend(row: dict, witness: list[dict], up: dict) -> dict:
        return {"tree": row["tree"], "block": row["place"], "witness": witness, "subroot": up["subroot"], "root": up["root"]}

    def enter(row: dict, witness: list[dict], up: dict) -> dict:
        return {"tree": row["doc_id"], "block": 0, "witness": witness, "subroot": row["digest"], "root": up["root"]}

    for nodes in reversed(top[1:]):
        above = written(with_witnesses(nodes, above, height, way, descend), "witnesses")
    above = written(with_witnesses(top[0], above, height, way, enter), "witnesses")
    for nodes in reversed(below[1:]):
        above = written(with_witnesses(nodes, above, height, way, descend), "witnesses")
    return with_witnesses(below[0], above, height, schema, make)


def document_witnesses(docs: DataFrame, group: str = "lang", height: int = BLOCK_HEIGHT) -> DataFrame:
    """``doc_id``, ``leaf``, ``witness``, ``subroot`` and ``root`` of every document.

    ``fold(leaf, witness)`` gives ``root``. Repeated rows are leaves of their own.
    """
    def row(node: dict, witness: list[dict], up: dict) -> dict:
        return {"doc_id": node["doc_id"], "leaf": node["digest"], "witness": witness, "subroot": up["subroot"], "root": up["root"]}

    return build_manifest(docs, f"doc_id long, leaf string, witness array<{STEP}>, subroot string, root string", row, group, height)


def verify_against(docs: DataFrame, received: Column, group: str = "lang", height: int = BLOCK_HEIGHT) -> DataFrame:
    """Check received documents against the manifest of ``docs``.

    ``received`` is the leaf digest of what arrived for a row, null if it is the
    row itself. ``folded_root`` is the root it leads to by the row's witness, and
    ``verified`` tells whether that is the ``root``. ``proof_sha256`` digests the
    witness's siblings.
    """
    def row(node: dict, witness: list[dict], up: dict) -> dict:
        folded = fold(node["received"] or node["digest"], witness)
        return {"doc_id": node["doc_id"], "leaf": node["digest"], "subroot": up["subroot"], "root": up["root"],
                "proof_sha256": digest_of(*(s["digest"] for s in witness if s["digest"])),
                "folded_root": folded, "verified": folded == up["root"]}

    schema = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
              "verified boolean")
    return build_manifest(docs, schema, row, group, height, received=received)
