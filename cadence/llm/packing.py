"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are cut only if they are longer than a sequence. Pieces are dealt into blocks of
about a thousand, and each block is packed by a grouping genetic algorithm: a crossover takes
well-filled sequences of one packing whole into another, drops the sequences that now hold a
piece twice, and puts the pieces that lost their place where they fit best. Very short
documents are bundled first, so that a block always fills many sequences. Each block is
worked on by several islands (tasks with their own random numbers), which send their best
packing to a neighbour between epochs. Sequences that stay loosely filled are taken apart and
their pieces packed again across blocks.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .graph import freeze
from .wordids import word_ids

BLOCK = 1000
ISLANDS = 2
EPOCHS = 2
CHILDREN = 12
#: Free tokens, as a share of a sequence, beyond which its pieces are packed again.
LOOSE = 0.02
#: Documents of up to this share of a sequence are bundled, up to four times as many tokens a bundle.
SHORT = 1 / 256

Packing = list[list[int]]


def best_fit(sizes: list[int], capacity: int, order: list[int], bins: Packing) -> Packing:
    """Puts the items in ``order`` into ``bins``, each where it leaves the least room, opening new ones as needed."""
    free = sorted((capacity - sum(sizes[i] for i in items), b) for b, items in enumerate(bins))
    for i in order:
        at = bisect_left(free, (sizes[i],))
        if at < len(free):
            room, b = free.pop(at)
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        insort(free, (room - sizes[i], b))
    return bins


def fitness(sizes: list[int], capacity: int, bins: Packing) -> tuple[int, float]:
    """Fewer sequences are better; among equals, those filled most unevenly, which leaves room in one place."""
    return -len(bins), sum((sum(sizes[i] for i in items) / capacity) ** 2 for items in bins)


def crossover(sizes: list[int], capacity: int, mother: Packing, father: Packing, rng: random.Random) -> Packing:
    full = sorted(father, key=lambda items: sum(sizes[i] for i in items), reverse=True)
    injected = rng.sample(full[:len(full) // 2 + 1], k=len(full) // 4 + 1)
    taken = {i for items in injected for i in items}
    kept = [items[:] for items in mother if taken.isdisjoint(items)]
    displaced = [i for items in mother if not taken.isdisjoint(items) for i in items if i not in taken]
    # A few loose sequences are taken apart too, so that their room can be used anew.
    kept.sort(key=lambda items: sum(sizes[i] for i in items))
    loose = rng.randint(0, min(3, len(kept)))
    displaced += [i for items in kept[:loose] for i in items]
    displaced.sort(key=lambda i: -sizes[i])
    return best_fit(sizes, capacity, displaced, [*map(list, injected), *kept[loose:]])


def evolve(sizes: list[int], capacity: int, arrived: list[Packing], seed: int) -> Packing:
    """The best packing that an island finds, starting from those that arrived (the first time, from its own)."""
    rng = random.Random(seed)
    people = [[items[:] for items in packing] for packing in arrived]
    while len(people) < 4:
        noise = 0.0 if not people else 0.15
        order = sorted(range(len(sizes)), key=lambda i: -sizes[i] * (1 + noise * rng.random()))
        people.append(best_fit(sizes, capacity, order, []))
    ranked = sorted(((fitness(sizes, capacity, p), n, p) for n, p in enumerate(people)), reverse=True)
    least = -(-sum(sizes) // capacity)
    for n in range(CHILDREN):
        if len(ranked[0][2]) == least:
            break
        mother, father = rng.sample(ranked, 2)
        child = crossover(sizes, capacity, mother[2], father[2], rng)
        ranked = sorted([*ranked, (fitness(sizes, capacity, child), len(people) + n, child)], reverse=True)[:4]
    return ranked[0][2]


def bundles(lengths: np.ndarray, short: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An order of the pieces in which bundles stand together; and in that order each piece's place in its bundle, the
    tokens before it there, and the tokens of the whole bundle. Pieces over ``short`` tokens are bundles of their own."""
    order = np.argsort(lengths <= short, kind="stable")
    at, before, total, first = 0, [], 0, []
    for k, size in enumerate(lengths[order].tolist()):
        if size > short or total + size > 4 * short or (k and lengths[order[k - 1]] > short):
            at, total = k, 0
        first.append(at)
        before.append(total)
        total += size
    first, before = np.array(first, np.int64), np.array(before, np.int64)
    whole = np.bincount(first, lengths[order], len(order)).astype(np.int64)[first] if len(order) else before
    return order, np.arange(len(order)) - first, before, whole


def pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, capacity: int, end_id: int) -> DataFrame:
    """All pieces, in bundles: ``place`` in the bundle, tokens ``before`` it there, and ``size``, the tokens of the bundle."""
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end, step = word_ids(tokenizer), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for n, ids in enumerate(encoder.encode(list(batch["text"]))):
                ids += end
                rows += [(n, k, at // 4, min(step, len(ids) - at) // 4, crc32(ids[at:at + step]))
                         for k, at in enumerate(range(0, len(ids), step))]
            found = pd.DataFrame(rows, columns=["n", "piece", "start", "length", "ids_crc32"])
            found.insert(0, "doc_id", batch["doc_id"].array[found.pop("n").to_numpy()])
            order, place, before, size = bundles(found["length"].to_numpy(np.int64), int(SHORT * capacity))
            yield found.iloc[order].assign(place=place, before=before, size=size)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
                              "place long, before long, size long")


def _island(capacity: int, epoch: int) -> Callable[..., Column]:
    # The first epoch has no column for arrivals: Arrow can crash on lists of lists that are all empty.
    @F.pandas_udf("array<array<int>>")
    def own(block: pd.Series, island: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([evolve(s.tolist(), capacity, [], hash((int(k), int(i), epoch)))
                          for k, i, s in zip(block, island, sizes)])

    @F.pandas_udf("array<array<int>>")
    def best(block: pd.Series, island: pd.Series, sizes: pd.Series, arrived: pd.Series) -> pd.Series:
        return pd.Series([evolve(s.tolist(), capacity, [[b.tolist() for b in packing] for packing in a],
                                 hash((int(k), int(i), epoch)))
                          for k, i, s, a in zip(block, island, sizes, arrived)])

    return best if epoch else own


def _packed(items: DataFrame, blocks: int, capacity: int) -> DataFrame:
    """``(block, bin, free, members)``: the sequences of every block, members as structs of the items' columns."""
    dealt = items.select(F.pmod(F.xxhash64("slot"), F.lit(blocks)).alias("block"), F.struct(*items.columns).alias("item"))
    block = freeze(dealt.groupBy("block").agg(F.sort_array(F.collect_list("item")).alias("items")))
    sizes = F.transform("items", lambda x: x["size"])
    state = block.select("block", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"), sizes.alias("sizes"))
    for epoch in range(EPOCHS):
        best = _island(capacity, epoch)
        found = freeze(state.repartition("block", "island").select(
            "block", "island", best(*state.columns).alias("packing")))
        # Each island keeps its best packing and sends it to the next one.
        sent = found.select("block", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)).alias("island"), "packing")
        arrived = sent.groupBy("block", "island").agg(F.collect_list("packing").alias("arrived"))
        state = block.select("block", sizes.alias("sizes")).join(arrived, "block").select("block", "island", "sizes", "arrived")
    chosen = found.groupBy("block").agg(F.min_by("packing", F.struct(F.size("packing"), "island")).alias("packing"))
    return (block.join(chosen, "block").select("block", "items", F.posexplode("packing").alias("bin", "members"))
            .select("block", "bin", F.transform("members", lambda i: F.col("items")[i]).alias("members"))
            .withColumn("free", capacity - F.aggregate("members", F.lit(0).cast("long"), lambda a, x: a + x["size"])))


def packed_sequences(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids by the vocabulary file ``tokenizer`` and ``end_id``. Those
    longer than ``capacity`` are cut into pieces of that length, the last one shorter.
    ``start`` is where a piece starts in its document, ``offset`` where it stands in its
    sequence, and ``ids_crc32`` the checksum of its ids as little-endian unsigned 32-bit
    integers. Null and empty texts consist of ``end_id`` alone. Repeated rows and null ids are
    packed like all others.
    """
    found = freeze(pieces(docs, tokenizer, id_col, text_col, capacity, end_id).withColumn("slot", F.monotonically_increasing_id()))
    piece = ["doc_id", "piece", "start", "length", "ids_crc32"]
    # The first piece of a bundle is packed for all of it.
    kept = [*piece, "slot", "size"]
    done = found.where(F.col("size") == capacity).select(*kept, F.col("slot").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left = found.where((F.col("size") < capacity) & (F.col("place") == 0)).select(*kept)
    count = left.count()
    while count:
        blocks = -(-count // BLOCK)
        packed = freeze(_packed(left, blocks, capacity))
        loose = packed.where(F.col("free") > int(LOOSE * capacity))
        again = loose.select(F.explode("members").alias("m")).select("m.*")
        remaining = again.count()
        if blocks == 1 or remaining > count // 2:
            remaining, final = 0, packed
        else:
            final = packed.where(F.col("free") <= int(LOOSE * capacity))
        before = F.aggregate(F.slice("members", 1, F.col("at")), F.lit(0).cast("long"), lambda a, x: a + x["size"])
        # A sequence is named after its first piece, which no other sequence holds.
        done = done.union(final.select(F.col("members")[0]["slot"].alias("sequence_id"), "members", F.posexplode("members").alias("at", "m"))
                          .select(*[f"m.{c}" for c in kept], "sequence_id", before.alias("offset")))
        left, count = again, remaining
    bundled = done.where(F.col("size") > F.col("length")).select("slot", "sequence_id", "offset")
    others = (found.where("place > 0").withColumn("slot", F.col("slot") - F.col("place")).join(bundled, "slot")
              .select(*piece, "sequence_id", (F.col("offset") + F.col("before")).alias("offset")))
    return done.select(*piece, "sequence_id", "offset").union(others)
