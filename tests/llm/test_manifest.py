"""The manifest against a tree built node by node, for groups of every shape. Rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cadence.llm import manifest
from cadence.llm.manifest import BLOCK, LEAF_COLUMNS


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes):
    """The root, and for each node the digests beside its path."""
    beside, below = [[] for _ in nodes], [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 3, len(nodes))) for at in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for start in below[at]:
                    beside[start] += [nodes[other] for other in run if other != at]
        below = [[start for at in run for start in below[at]] for run in runs]
        nodes = [digest(*[nodes[at] for at in run]) for run in runs]
    return nodes[0], beside


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = []
    for name in names:
        group = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees.append((group, *climb([leaf_of(r) for r in group])))
    root, tops = climb([subroot for _, subroot, _ in trees])
    return sorted((str(row[0]), leaf_of(row), subroot, root, digest(*beside, *top))
                  for (group, subroot, paths), top in zip(trees, tops) for row, beside in zip(group, paths))


@pytest.fixture
def table(spark):
    def make(rows):
        return spark.createDataFrame([(*r, 1, "x") for r in rows],
                                     "doc_id long, source string, lang string, n_chars long, text string, root int, path string")
    return make


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, "": 1, None: 2}, {"a": 4, "b": BLOCK, "é": BLOCK + 1, "z": 10, None: 28, "c": 1},
                                   {"hot": 2 * BLOCK + 5, **{f"s{n}": 1 for n in range(BLOCK + 2)}}])
def test_equals_a_tree_built_node_by_node(table, sizes):
    rows = [(1000 * n + place, source, None if n % 5 else "en", n, None if n % 7 == 3 else f"Zeile {n}\n" * (n % 3))
            for place, (source, count) in enumerate(sizes.items()) for n in range(count)]
    received = {"text": F.when(F.col("n_chars") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))}
    got = manifest.audited(table(rows), received).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(rows)
    changed = {leaf_of(r) for r in rows if r[3] % 2 == 0 and "\n" in (r[4] or "")}
    assert all(r.verified == (r.leaf not in changed) == (r.folded_root == r.root) for r in got)


def test_odd_rows(table):
    rows = [(None, None, None, None, None), (None, None, None, None, None), (1, "a", "", 0, ""), (1, "a", "", 0, "other"), (1, "a", "", 0, ""),
            (2, "a", None, None, "long " * 300_000)]
    got = manifest.audited(table(rows), {}).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(rows)
    assert all(r.verified for r in got)
    assert manifest.audited(table([]), {}).count() == 0


def test_keeps_other_columns(table):
    leaves = table([(1, "a", "en", 2, "x"), (2, "b", "en", 2, "y")]).withColumn("leaf", manifest.leaf(*LEAF_COLUMNS))
    got = manifest.manifest(leaves)
    assert got.columns == ["doc_id", "source", "lang", "n_chars", "text", "leaf", "subroot", "root", "path"]
    assert got.where(manifest.folded(F.col("leaf"), F.col("path")) == F.col("root")).count() == 2
