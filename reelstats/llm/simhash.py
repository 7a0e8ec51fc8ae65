"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has a bit for each of the 64 bits that most shingle hashes of a text
share.  Two fingerprints that differ in at most three bits agree in at least one
quarter, and in at least one quarter of what is left, so they meet in one of sixteen
shards.  Each shard builds a BK-tree over its fingerprints and follows only the edges
within the radius.  Equal fingerprints enter the search once, whatever their number.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.words import LOWER, SPACED, Slice, slices

#: Links that a task holds before it thins them to one per fingerprint.
LINKS = 200_000


def fingerprints(words: Slice, shingle: int, seed: int = 42) -> np.ndarray:
    """The 64-bit SimHash of each text of a slice; zero where it has no words."""
    data = LOWER[words.data]
    size = words.ends - words.starts
    place = np.concatenate([[0], np.cumsum(size + 1)])  # in the text with one space between words
    spaced = np.full(place[-1], 32, np.uint8)
    at = np.flatnonzero(SPACED[data])
    spaced[np.repeat(place[:-1] - words.starts, size) + at] = data[at]
    joined = spaced.tobytes()
    count = np.diff(words.first)
    each = np.where(count == 0, 0, np.maximum(count - shingle + 1, 1))  # shingles of each text
    begin = np.repeat(words.first[:-1] - (np.cumsum(each) - each), each) + np.arange(each.sum())
    last = np.minimum(begin + shingle, np.repeat(words.first[1:], each))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(place[begin].tolist(), (place[last] - 1).tolist())),
                         np.uint64, len(begin))
    found, row = np.zeros(len(count), np.uint64), np.repeat(np.arange(len(count)), each)
    for bit in range(64):
        ones = np.bincount(row, (hashes >> np.uint64(bit)) & np.uint64(1), len(count))
        found |= (2 * ones > each).astype(np.uint64) << np.uint64(bit)
    return found


class Node:
    """A BK-tree node: children hang on the edge of their distance to it."""

    __slots__ = ("value", "edges")

    def __init__(self, value: int) -> None:
        self.value, self.edges = value, {}


def tree_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Positions of linked values: each is sought in the tree of those before it, then added.

    The values differ from each other.
    """
    root, place = None, {}
    for i, value in enumerate(values):
        place[value] = i
        if root is None:
            root = Node(value)
            continue
        stack = [root]
        while stack:
            node = stack.pop()
            distance = (node.value ^ value).bit_count()
            if distance <= radius:
                yield i, place[node.value]
            stack += [child for edge, child in node.edges.items() if abs(edge - distance) <= radius]
        node = root
        while (child := node.edges.get(distance := (node.value ^ value).bit_count())) is not None:
            node = child
        node.edges[distance] = Node(value)


def thin(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The fewest links that connect the same ids."""
    lead: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := lead.setdefault(x, x)) != x:
            lead[x] = lead[up]
            x = lead[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        lead[max(a, b)] = min(a, b)
    return [(x, find(x)) for x in list(lead) if find(x) != x]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[int]]]:
    """Fingerprints and ids of each shard with two or more; the rows of a shard follow each other."""
    rest = [np.zeros(0, np.int64)] * 3
    for batch in itertools.chain(batches, [None]):
        if batch is None:
            shard, value, lead = rest
            done = len(shard)
        else:
            shard, value, lead = (np.concatenate([r, c.to_numpy()]) for r, c in zip(rest, batch.columns))
            done = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0  # the last shard may go on
            rest = [shard[done:], value[done:], lead[done:]]
        cuts = np.flatnonzero(np.diff(shard[:done], prepend=-1, append=-1))
        for i in np.flatnonzero(np.diff(cuts) > 1).tolist():
            rows = slice(cuts[i], cuts[i + 1])
            yield value[rows].view(np.uint64).tolist(), lead[rows].tolist()


def _search(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """The links of all shards, as few as connect the same fingerprints."""
    links: list[tuple[int, int]] = []

    def out() -> pa.RecordBatch:
        a, b = zip(*links) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    for values, ids in _shards(batches):
        for i, j in tree_links(values, radius):
            links.append((ids[i], ids[j]))
            if len(links) >= LINKS:
                links = thin(links)
                if len(links) > LINKS // 2:
                    yield out()
                    links = []
    links = thin(links)
    yield out()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed 64-bit integer) and ``component_id`` of each row.

    Words are separated by ASCII white space and compared with A-Z lower-cased.
    Fingerprints that differ in at most ``radius`` bits (3 at most) are linked, and
    ``component_id`` is the smallest id that links lead to.  Null and empty texts have
    fingerprint zero and are linked like any other.  A row with a null id belongs to
    the component of its fingerprint, but links nothing: its component is null if all
    ids there are.  Other columns are ignored, and an empty table gives no rows.
    """
    if not 0 <= radius <= 3:
        raise ValueError("radius must be 0 to 3")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprints(words, shingle) for words in slices(batch.column(1), SPACED)]
            both = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(both)], names=["doc_id", "fingerprint"])

    signed = (docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
              .mapInArrow(sign, "doc_id long, fingerprint long").checkpoint())
    leads = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("lead")).checkpoint()

    def part(value: Column, start: int, bits: int) -> Column:
        return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << bits) - 1))

    shards = []
    for i in range(4):
        quarter = part(F.col("fingerprint"), 16 * i, 16)
        others = [16 * k for k in range(4) if k != i]
        # the other 48 bits in four parts of 12: the top four bits of each quarter make the fourth
        parts = [part(F.col("fingerprint"), start, 12) for start in others]
        tops = [part(F.col("fingerprint"), start + 12, 4) for start in others]
        parts.append(tops[0] + tops[1] * 16 + tops[2] * 256)
        shards += [F.lit((4 * i + j) << 28) + quarter * 4096 + p for j, p in enumerate(parts)]
    links = (leads.where("lead is not null")
             .select(F.explode(F.array(*shards)).alias("shard"), "fingerprint", "lead")
             .repartition("shard").sortWithinPartitions("shard", "fingerprint")
             .mapInArrow(lambda batches: _search(batches, radius), "a long, b long"))
    groups = (leads.join(connected_components(links), F.col("lead") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("component", "lead").alias("component_id")))
    return signed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` (key ``doc_id``) without all but the first document of each near-duplicate group.

    Of rows that repeat an id, one stays; rows with a null id stay if their group has
    no other.
    """
    found = near_duplicates(docs, shingle, radius)
    kept = found.where("component_id = doc_id").select(F.col("doc_id").alias("_kept")).distinct()
    named = docs.join(kept, F.col("doc_id") == F.col("_kept")).drop("_kept").dropDuplicates(["doc_id"])
    if not found.where("component_id is null").limit(1).count():
        return named
    return named.union(docs.where("doc_id is null").dropDuplicates(["text"]))
