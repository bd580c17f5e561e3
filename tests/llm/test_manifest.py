"""Merkle manifests against trees built level by level from whole lists."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tillcraft.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of digests and, per leaf, its siblings with their place."""
    paths, nodes, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i - i % 2:i - i % 2 + 2]
            paths[leaf].append((i % 2, run[1 - i % 2]) if len(run) == 2 else (None, ""))
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def plain_fold(leaf, path):
    for right, sibling in path:
        leaf = sha(sibling, leaf) if right else sha(leaf, sibling)
    return leaf


def plain_leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([plain_leaf(r) for r in groups[g]]) for g in names}
    root, top = plain_tree([trees[g][0] for g in names])
    out = {}
    for g, above in zip(names, top):
        for row, path in zip(groups[g], trees[g][1]):
            path = path + above
            changed = row
            if zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None:
                changed = row[:3] + (row[3] + 1,) + row[4:]
            folded = plain_fold(plain_leaf(changed), path)
            out[row[0]] = (plain_leaf(row), trees[g][0], root, sha(*(s for _, s in path)), folded, folded == root)
    return out


def altered():
    """Made-up damage: one id in seven arrives with another length."""
    return F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, manifest.leaf_digest(n_chars=F.col("n_chars") + 1))


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string"


@pytest.mark.parametrize("height", [1, 2, 12])
def test_manifest_equals_whole_trees(spark, odd_texts, height):
    # Made-up rows: null fields, an empty group name, groups of 1, 2 and many.
    rows = [(i, None if i % 5 == 0 else f"s{i}", "de", None if i % 4 == 0 else len(t or ""), t) for i, t in odd_texts]
    rows += [(100 + i, "s", ["en", None, "", "één"][min(i % 13, 3)], i, "text") for i in range(45)]
    rows += [(900, "s", "single", 4, "only"), (901, "s", "two", 4, "a"), (-902, "s", "two", 4, "b")]
    docs = spark.createDataFrame([r + ("clash",) for r in rows], SCHEMA).repartition(4)
    got = manifest.verify_against(docs, altered(), height=height).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_manifest(rows) and len(got) == len(rows)
    witnesses = manifest.document_witnesses(docs, height=height).collect()
    assert len(witnesses) == len(rows)
    assert all(manifest.fold(r.leaf, [s.asDict() for s in r.witness]) == r.root for r in witnesses)


def test_manifest_of_one_and_of_no_documents(spark):
    one = spark.createDataFrame([(None, None, None, None, None, "clash")], SCHEMA)
    row = manifest.verify_against(one, altered()).first()
    assert row.leaf == row.subroot == row.root == sha("-----") and row.verified and row.proof_sha256 == sha()
    assert manifest.verify_against(one.where("false"), altered()).count() == 0


def test_repeated_rows_are_leaves_of_their_own(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "a", "clash")] * 3, SCHEMA)
    rows = manifest.document_witnesses(docs, height=1).collect()
    assert len(rows) == 3 and len({str(r.witness) for r in rows}) == 3
