"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each of them.

Every row is a leaf, the hash of its columns. The leaves of a group (a source, say) stand in
order of their ids; every ``WIDTH`` consecutive nodes have the hash of their digests as parent,
up to the group's root, and the roots of the groups go on in the same way to the root of the
dataset. Whoever holds the root can check a single row by its leaf and the digests beside its
path.

Nodes are kept in aligned blocks of ``WIDTH ** LEVELS``. A block holds a whole level as one
string of hex digits, so that parents are hashes of substrings of fixed width, and a node's
siblings are the substrings on both sides of it. The roots of the blocks form a level of their
own, which is treated alike until one node is left. So no task holds more than a block,
however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import row_number_by
from ..session import work_path
from .graph import freeze

#: Nodes that share a parent.
WIDTH = 3
#: Levels that one block spans.
LEVELS = 5
BLOCK = WIDTH ** LEVELS
#: Characters of a SHA-256 digest in hex.
DIGEST = 64
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(*columns: str | Column) -> Column:
    """The hash of some columns' values: each is ``-`` if null, else its size in bytes, a colon and the value as text."""
    def part(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def folded(node: Column, path: Column) -> Column:
    """The root that follows from a node and the digests beside its path."""
    return F.aggregate(path, node, lambda below, run: F.sha2(F.concat(run["left"], below, run["right"]), 256))


def path_digest(path: Column) -> Column:
    """One hash over all digests beside a path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def _levels(blocks: DataFrame) -> DataFrame:
    """Adds ``l0, l1, ...``, the levels of each block, and ``root``. A block that is its group's only one ends where one node is
    left; the nodes of all others go up through every level, alone or not."""
    found = blocks.withColumn("l0", F.array_join(F.transform("items", lambda i: i["node"]), ""))
    for n in range(LEVELS):
        below = F.col(f"l{n}")
        last = F.ceil(F.length(below) / (WIDTH * DIGEST)).cast("int") - 1
        parents = F.transform(F.sequence(F.lit(0), last),
                              lambda run: F.sha2(F.substring(below, run * WIDTH * DIGEST + 1, F.lit(WIDTH * DIGEST)), 256))
        found = found.withColumn(f"l{n + 1}", F.when(F.col("others") | (F.length(below) > DIGEST), F.array_join(parents, "")).otherwise(below))
    return found.withColumnRenamed(f"l{LEVELS}", "root")


def _path(at: Column) -> Column:
    """The digests beside the path of a block's node number ``at`` up to the block's root, a struct ``left, right`` per level."""
    runs = []
    for n in range(LEVELS):
        level, node = F.col(f"l{n}"), F.floor(at / WIDTH ** n).cast("int")
        place = node % WIDTH
        left = F.substring(level, (node - place) * DIGEST + 1, place * DIGEST)
        right = F.substring(level, (node + 1) * DIGEST + 1, (WIDTH - 1 - place) * DIGEST)
        runs.append(F.when(F.col("others") | (F.length(level) > DIGEST), F.struct(left.alias("left"), right.alias("right"))))
    return F.array_compact(F.array(*runs))


def _blocks(nodes: DataFrame) -> DataFrame:
    """``(group, block, items, others)`` from ``nodes(group, at, node, ...)``: the nodes of each block in order, and whether the
    group has other blocks. The first node of the second block is also told to the first one, which could not know otherwise."""
    block = F.floor(F.col("at") / BLOCK).cast("long")
    told = nodes.withColumn("block", F.explode(F.when(F.col("at") == BLOCK, F.array(block, F.lit(0).cast("long"))).otherwise(F.array(block))))
    own = F.floor(F.col("at") / BLOCK) == F.col("block")
    item = F.struct("at", *[c for c in nodes.columns if c not in ("group", "at")])
    return told.groupBy("group", "block").agg(F.sort_array(F.collect_list(F.when(own, item))).alias("items"),
                                              F.max(~own | (F.col("block") > 0)).alias("others"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of ``nodes(group, at, node, ...)``, where ``at`` counts each group's nodes from 0, then those of their roots, and
    so on until every group is down to one block."""
    stages = [freeze(_blocks(nodes))]
    while not stages[-1].where("others").isEmpty():
        stages.append(freeze(_blocks(_levels(stages[-1]).select("group", F.col("block").alias("at"), F.col("root").alias("node")))))
    return stages


def _descend(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every node of the first stage with its ``path``, going down from ``tops(group, path, ...)``, the paths of the groups' roots.

    All other columns of ``tops`` are passed on. Blocks meet the one node that stands for them, so a large group is no hot key.
    """
    passed = [c for c in tops.columns if c not in ("group", "path")]
    found = tops.withColumn("at", F.lit(0).cast("long"))
    for blocks in reversed(stages):
        above = found.select("group", F.col("at").alias("block"), F.col("path").alias("above"), *passed)
        marked = _levels(blocks.join(above, ["group", "block"]))
        items = F.transform("items", lambda i, n: F.struct(i.alias("i"), F.concat(_path(n), F.col("above")).alias("path")))
        found = marked.select("group", *passed, F.explode(items).alias("x")).select("group", *passed, "x.i.*", "x.path")
    return found


def manifest(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "source", leaf_col: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, the root of the row's group, ``root``, that of the dataset, and ``path``.

    ``path`` has a struct ``left, right`` for every level from the leaf to the root: the digests
    of the other nodes with the same parent. Groups come in order of their names, bytewise, rows
    without a group first. Rows stand in order of their ids, null ids first, and equal ids in
    order of their leaves; repeated rows have a leaf each. All other columns are kept. A table
    without rows has no root.
    """
    work_path(leaves.sparkSession)  # numbering rows needs the shared folder
    row = F.struct(*[F.col(c).alias(f"c{n}") for n, c in enumerate(leaves.columns)])
    # The sign keeps an empty name apart from none, and the order as it is.
    named = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("group"),
                          F.col(id_col).alias("id"), F.col(leaf_col).alias("node"), row.alias("row"))
    placed = row_number_by(named, ["group"], [F.col("id").asc_nulls_first(), F.col("node").asc()], "at")
    within = _climb(placed.select("group", (F.col("at") - 1).alias("at"), "node", "row"))
    subroots = _levels(within[-1]).select("group", F.col("root").alias("node"))
    numbered = row_number_by(subroots, [], [F.col("group").asc()], "at")
    across = _climb(numbered.select(F.lit("").alias("group"), (F.col("at") - 1).alias("at"), "node", F.col("group").alias("name")))
    whole = _levels(across[-1]).select("group", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.col("root").alias("all"))
    tops = _descend(across, whole).select(F.col("name").alias("group"), "path", F.col("node").alias("subroot"), "all")
    return _descend(within, freeze(tops)).select(
        *[F.col(f"row.c{n}").alias(c) for n, c in enumerate(leaves.columns) if c not in ("subroot", "root", "path")],
        "subroot", F.col("all").alias("root"), "path")


def audited(docs: DataFrame, received: dict[str, Column], columns: tuple[str, ...] = LEAF_COLUMNS, id_col: str = "doc_id",
            group_col: str = "source") -> DataFrame:
    """Checks what has been received of ``docs`` against their manifest: ``id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``received`` says which of the ``columns`` may have changed on the way, and gives their values
    as received. ``folded_root`` is the root that follows from them and the row's path; the row is
    verified if it is the root of the manifest.
    """
    leaves = docs.select(F.col(id_col).alias("doc_id"), F.col(group_col).alias("source"), leaf(*columns).alias("leaf"),
                         leaf(*[received.get(c, c) for c in columns]).alias("received"))
    back = folded(F.col("received"), F.col("path"))
    return (manifest(leaves).select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), back.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
