"""How the sources of a corpus differ in the words they use.

A first pass counts, exactly, in how many documents of a language each term stands, and
keeps those in enough of them.  The kept terms get a minimal perfect hash, built in shards,
which is broadcast.  A second pass over the texts then counts them in dense arrays, one for
each group of a language and a source, with a slot for each kept term.  Last, the counts
of one shard meet, so that all groups can be compared term by term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.perfect_hash import PerfectHashes, build
from reelstats.llm.words import LOWER, LETTERS, mix, slices

#: Kept terms of a shard, on average, and the most of all that are broadcast at once.
SHARD_TERMS, BROADCAST_TERMS = 8192, 4_000_000
#: Most counters that a task holds before it hands on what it has.
MOST_COUNTERS = 1 << 25
#: Texts of one batch are looked at in parts of this many bytes, so that repeated terms meet.
PART_BYTES = 1 << 22
#: Shares are whole numbers out of this many.
SHARE = 1_000_000_000
#: A counted term as it travels between tasks.
COUNTED = np.dtype([("slot", "<u4"), ("n", "<u4")])


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts that stand at the given places of ``data``."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    at = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at].tobytes()))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``term`` and the number of documents that hold it, for parts of the input."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        codes = langs.indices.to_numpy(zero_copy_only=False)
        salt = mix(np.arange(1, len(langs.dictionary) + 1, dtype=np.uint64))
        for part in slices(batch.column(1), LETTERS, PART_BYTES):
            if not len(part.starts):
                continue
            rows = part.rows()
            lang = codes[part.lo + rows]
            keys = part.hashes(lower=True) ^ salt[lang]
            order = np.argsort(keys, kind="stable")
            keys, rows = keys[order], rows[order]
            new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
            new_row = new_key | np.concatenate([[True], rows[1:] != rows[:-1]])
            first = np.flatnonzero(new_key)
            at = order[first]
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang[at])), _gather(LOWER[part.data], part.starts[at], part.ends[at]),
                 pa.array(np.add.reduceat(new_row.astype(np.int64), first))], names=["lang", "term", "documents"])


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the hash that the second pass finds for each term."""
    for batch in batches:
        keys = [part.hashes() for part in slices(batch.column(1), LETTERS)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.concatenate(keys).view(np.int64))], names=["lang", "term", "key"])


def _shard(table: pa.Table) -> pa.Table:
    """The perfect hash of one shard, with its terms by slot."""
    words, bits, order = build(table["key"].to_numpy().view(np.uint64))
    return pa.table({
        "lang": table["lang"][:1], "shard": table["shard"][:1], "words": pa.array([words.tolist()], pa.list_(pa.int64())),
        "bits": [bits.tobytes()], "keys": [table["key"].to_numpy()[order].tobytes()],
        "terms": pa.array([table["term"].take(pa.array(order)).to_pylist()], pa.list_(pa.string()))})


def kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """Shards of the terms in at least so many documents of their language: hashes and terms."""
    counts = docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, documents long")
    kept = (counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
            .where(F.col("documents") >= least_documents).select("lang", "term").checkpoint())
    # One row per language; `recount` lists the shards on the driver as well.
    shards = kept.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD_TERMS).alias("shards"))
    keyed = kept.mapInArrow(_with_keys, "lang string, term string, key long").join(F.broadcast(shards), "lang")
    return (keyed.withColumn("shard", (F.shiftrightunsigned("key", 1) % F.col("shards")).cast("int")).groupBy("lang", "shard")
            .applyInArrow(_shard, "lang string, shard int, words array<long>, bits binary, keys binary, terms array<string>").checkpoint())


class _Recount:
    """Counts the terms of some shards in the texts of a task, group by group."""

    def __init__(self, shards: list) -> None:
        """``shards``: those of each language stand together, in order; ``of`` is how many the language has in all."""
        self.names = [(row["lang"], row["shard"]) for row in shards]
        self.hashes = PerfectHashes([
            (np.array(row["words"], np.int64), np.frombuffer(row["bits"], "<u8"), np.frombuffer(row["keys"], "<u8"))
            for row in shards]) if shards else None
        self.langs: dict[str, tuple[int, int, int, int]] = {}
        for number, row in enumerate(shards):
            begin, first, _, of = self.langs.get(row["lang"], (number, row["shard"], 0, row["of"]))
            self.langs[row["lang"]] = begin, first, number + 1, of

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[tuple[str, str], np.ndarray] = {}
        for batch in batches:
            groups = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            numbers = {group: number for number, group in enumerate(dict.fromkeys(groups))}
            of_row = np.array([numbers[group] for group in groups], np.int64)
            order = np.argsort(of_row, kind="stable")
            of_row, names = of_row[order], list(numbers)
            for part in slices(batch.column(2).take(pa.array(order)), LETTERS):
                keys = part.hashes(lower=True) if self.langs else None
                for number in np.unique(of_row[part.lo:part.hi]):
                    group = names[number]
                    begin, first, end, of = self.langs.get(group[0], (0, 0, 0, 1))
                    size = int(self.hashes.first[end] - self.hashes.first[begin]) if end else 0
                    if group not in counters:
                        if counters and size + sum(map(len, counters.values())) > MOST_COUNTERS:
                            yield from self.counted(counters)
                            counters.clear()
                        counters[group] = np.zeros(size, np.uint32)
                    if not size:
                        continue
                    lo, hi = np.searchsorted(of_row[part.lo:part.hi], [number, number + 1])
                    own = keys[part.first[lo]:part.first[hi]]
                    shard = ((own >> np.uint64(1)) % np.uint64(of)).astype(np.int64) - first
                    here = (shard >= 0) & (shard < end - begin)
                    slots = self.hashes.find(own[here], shard[here] + begin)
                    np.add.at(counters[group], slots[slots >= 0] - self.hashes.first[begin], 1)
        yield from self.counted(counters)

    def counted(self, counters: dict[tuple[str, str], np.ndarray]) -> Iterator[pa.RecordBatch]:
        """One row for each group and shard, and one without a shard for the group itself."""
        for (lang, source), counts in counters.items():
            rows = [(-1, 0, b"")]
            begin, _, end, _ = self.langs.get(lang, (0, 0, 0, 1))
            for number in range(begin, end):
                lo, hi = self.hashes.first[number:number + 2] - self.hashes.first[begin]
                found = np.flatnonzero(counts[lo:hi])
                if len(found):
                    held = np.empty(len(found), COUNTED)
                    held["slot"], held["n"] = found, counts[lo:hi][found]
                    rows.append((self.names[number][1], int(held["n"].sum(dtype=np.int64)), held.tobytes()))
            shards, totals, counted = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(rows)), pa.array([source] * len(rows)), pa.array(shards, pa.int32()),
                 pa.array(totals, pa.int64()), pa.array(counted, pa.binary())], names=["lang", "source", "shard", "total", "counted"])


def recount(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """How often each group uses each kept term: ``lang``, ``source``, ``shard``, ``total``, ``counted``.

    The hashes are broadcast in blocks of ``BROADCAST_TERMS`` terms, and each block takes a
    pass over the texts, so memory stays bounded however many terms are kept.
    """
    spark = docs.sparkSession
    sizes = (shards.select("lang", "shard", F.size("terms").alias("n")).orderBy("lang", "shard").toPandas())
    sizes["block"] = (sizes["n"].cumsum() - sizes["n"]) // BROADCAST_TERMS
    of = sizes.groupby("lang")["shard"].count().to_dict()
    found = None
    for _, block in sizes.groupby("block") if len(sizes) else [(0, sizes)]:
        wanted = spark.createDataFrame(list(zip(block["lang"], map(int, block["shard"]))), "lang string, shard int")
        rows = shards.drop("terms").join(F.broadcast(wanted), ["lang", "shard"]).collect()
        rows = sorted(({**row.asDict(), "of": of[row["lang"]]} for row in rows), key=lambda row: (row["lang"], row["shard"]))
        held = spark.sparkContext.broadcast(rows)
        counted = docs.select("lang", "source", "text").mapInArrow(
            lambda batches, held=held: _Recount(held.value)(batches),
            "lang string, source string, shard int, total long, counted binary").checkpoint()
        held.destroy()
        found = counted if found is None else found.unionByName(counted)
    return found


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(SHARE * (count + 1) / (total + terms))``, digit by digit so that nothing overflows."""
    whole, rest = np.zeros(np.broadcast_shapes(counts.shape, totals.shape), np.int64), counts + 1
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // (totals + terms), rest % (totals + terms)
    return whole + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare(lang: str, terms: list[str], kept: int, sources: list, counts: np.ndarray, most_terms: int) -> pa.RecordBatch:
    """All pairs of sources over the terms of one shard, and the terms that set each source apart."""
    names, totals = [s["source"] for s in sources], np.array([s["total"] for s in sources], np.int64)
    rows: list[tuple] = []
    if terms:
        p = shares(counts, totals[:, None], kept)
        q = shares(counts.sum(axis=0), totals.sum(), kept)
        rank = np.empty(len(terms), np.int64)
        rank[sorted(range(len(terms)), key=lambda i: terms[i].encode())] = np.arange(len(terms))
    for number, name in enumerate(names):
        values = _difference(p[number], p).sum(axis=1).tolist() if terms else [0] * len(names)
        rows += [(name, "pair", other, value) for other, value in zip(names, values) if other != name]
        if terms:
            value = _difference(p[number], q)
            above = np.flatnonzero((counts[number] > 0) & (p[number] > q))
            best = above[np.lexsort((rank[above], -value[above]))[:most_terms]]
            rows += [(name, "term", terms[i], int(value[i])) for i in best]
    source, part, item, value = zip(*rows) if rows else ([], [], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(rows), pa.string()), pa.array(source, pa.string()), pa.array(part, pa.string()),
         pa.array(item, pa.string()), pa.array(value, pa.int64())], names=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, least_documents: int = 3, most_terms: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` holds the other sources of the language, by how much this source differs from
    them over all kept terms; part ``term`` the terms that this source uses more than its
    language does, the ``most_terms`` that stand out most.  Ties go to the smaller item.

    ``docs`` has ``lang``, ``source`` and ``text``; a null in any of them counts as empty, and
    other columns are ignored.  Terms are runs of letters and non-ASCII characters, with A-Z in lower case.  A
    group without terms, or a language without kept terms, is compared all the same; a
    repeated row counts each time; an empty table gives no rows.  Terms are told apart by 64-bit hashes.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    shards = kept_terms(docs, least_documents)
    counted = recount(docs, shards)
    sources = counted.groupBy("lang", "source").agg(F.sum("total").alias("total"))
    langs = (sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
             .join(shards.groupBy("lang").agg(F.sum(F.size("terms")).alias("kept")), "lang", "left"))
    heads = langs.join(shards.select("lang", "shard", "terms"), "lang", "left").withColumn("shard", F.coalesce("shard", F.lit(0)))
    rows = heads.unionByName(counted.where("shard >= 0").select("lang", "shard", "source", "counted"), allowMissingColumns=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each shard's head comes first, then what all tasks counted."""
        head = counts = places = None
        for batch in batches:
            fields = [batch.column(name) for name in ("sources", "source", "counted")]
            for i, (is_head, source, held) in enumerate(zip(pc.is_valid(fields[0]).to_pylist(), fields[1].to_pylist(), fields[2])):
                if is_head:
                    if head:
                        yield _compare(*head, counts, most_terms)
                    row = batch.slice(i, 1).to_pylist()[0]
                    head = row["lang"], row["terms"] or [], row["kept"] or 0, row["sources"]
                    counts = np.zeros((len(row["sources"]), len(head[1])), np.int64)
                    places = {s["source"]: number for number, s in enumerate(row["sources"])}
                else:
                    found = np.frombuffer(held.as_buffer(), COUNTED)
                    counts[places[source], found["slot"]] += found["n"]
        if head:
            yield _compare(*head, counts, most_terms)

    compared = (rows.repartition("lang", "shard").sortWithinPartitions("lang", "shard", F.col("sources").isNull())
                .mapInArrow(compare, "lang string, source string, part string, item string, value long").checkpoint())
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = compared.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = compared.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(terms)
