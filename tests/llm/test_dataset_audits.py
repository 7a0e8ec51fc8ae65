"""Exact copies, Merkle proofs and word use by source against brute force, on rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import merkle, queries
from reelstats.llm.divergence import shares, source_divergence
from reelstats.llm.exact_copies import mark_copies, text_digest
from reelstats.llm.perfect_hash import PerfectHashes, build

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows_made_up(n: int = 700) -> list[tuple]:
    """Null, empty, long, repeated and accented texts; one source holds half of the rows."""
    pick = random.Random(7)
    words = ["Ähre", "ähre", "ABC", "abc", "İ", "x1y", "don't", "été", "ÉTÉ", *("w" + chr(97 + i) * 3 for i in range(20))]
    rows = [(-3, None, None, None, None), (-2, "", "", "", 0), (-1, "word " * 60_000, "en", "long", 300_000), (0, "Alone", "la", "tiny", 5)]
    for i in range(1, n):
        text = "COPY copy" if i % 3 == 0 else " ".join(pick.choices(words, k=pick.randint(0, 12)))
        rows.append((i, text, pick.choice(["en", "en", "de"]), "hot" if i % 2 else f"s{i % 40}", len(text)))
    return rows


@pytest.fixture(scope="module")
def made_up():
    return rows_made_up()


@pytest.fixture(scope="module")
def docs(spark, made_up):
    table = spark.createDataFrame(made_up, SCHEMA).repartition(5)
    for name in ("keep_id", "place", "node", "rank", "total"):  # clash with columns the operators make
        table = table.withColumn(name, F.lit("clash"))
    return table


# -- exact copies ------------------------------------------------------------------
@pytest.mark.parametrize("most_bitmaps", [1 << 15, 1])
def test_copies_equal_a_plain_grouping(docs, made_up, most_bitmaps):
    groups = defaultdict(list)
    for doc_id, text, *_ in made_up:
        groups[(text or "").translate(UPPER)].append(doc_id)
    want = {(i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    marked = mark_copies(docs.withColumn("digest", text_digest("text")), "doc_id", "digest", most_bitmaps)
    assert {tuple(r) for r in marked.select("doc_id", "keep_id", "group_size", "kept").collect()} == want
    assert set(docs.columns) <= set(marked.columns) and marked.count() == len(made_up)


def test_large_groups_null_keys_and_empty_tables_of_copies(spark):
    rows = spark.createDataFrame([(i, b"same") for i in range(1500)] + [(None, b"null key"), (9, None), (9, None)], "id long, digest binary")
    sizes = Counter((r["keep_id"], r["group_size"], r["kept"]) for r in mark_copies(rows, "id", "digest").collect())
    assert sizes == {(1499, 1500, False): 1499, (1499, 1500, True): 1, (None, 1, True): 1, (9, 2, True): 2}
    assert mark_copies(rows.limit(0), "id", "digest").count() == 0


# -- Merkle manifest -----------------------------------------------------------------
def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climbed(leaves: dict, found: dict, sources: dict) -> dict:
    """Subroot, root, siblings and folded digest of every row, one row at a time."""
    siblings, folded, subroots = {i: "" for i in leaves}, dict(found), {}

    def climb(nodes):
        while len(nodes) > 1:
            above = []
            for at in range(0, len(nodes), 16):
                run = nodes[at:at + 16]
                for i, (_, ids) in enumerate(run):
                    before, after = ("".join(d for d, _ in part) for part in (run[:i], run[i + 1:]))
                    for row in ids:
                        siblings[row] += before + after
                        folded[row] = hashed(before + folded[row] + after)
                above.append((hashed("".join(d for d, _ in run)), [row for _, ids in run for row in ids]))
            nodes = above
        return nodes[0]

    tops = []
    for name in sorted(set(sources.values()), key=lambda s: (s is not None, (s or "").encode())):
        tops.append(climb([(leaves[i], [i]) for i in sorted(leaves) if sources[i] == name]))
        subroots.update(dict.fromkeys(tops[-1][1], tops[-1][0]))
    root = climb(tops)[0]
    return {i: (leaves[i], subroots[i], root, siblings[i], folded[i], folded[i] == root) for i in leaves}


@pytest.mark.parametrize("only", [None, "s2", "tiny"])
def test_proofs_equal_a_tree_built_by_hand(docs, made_up, scratch, only):
    rows = docs if only is None else docs.where(F.col("source") == only)
    held = {r[0]: r for r in made_up if only is None or r[3] == only}
    rows = rows.select("doc_id", "source", merkle.row_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    rows = rows.withColumn("found", F.when(F.col("doc_id") % 7 == 0, F.sha2(F.lit(b"altered"), 256)).otherwise(F.col("leaf")))
    def digest(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    leaves = {i: hashed(digest(i) + digest(r[1])) for i, r in held.items()}
    found = {i: hashed("altered") if i % 7 == 0 else leaf for i, leaf in leaves.items()}
    want = climbed(leaves, found, {i: r[3] for i, r in held.items()})
    got = merkle.prove_rows(rows, "doc_id", "source", "leaf", "found", f"{scratch}/manifest").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(held)


def test_repeated_rows_and_empty_tables_in_a_manifest(docs, scratch):
    leaf = merkle.row_digest(F.col("doc_id"), F.col("text"))
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), leaf.alias("found"))
    twice = merkle.prove_rows(rows.union(rows), "doc_id", "source", "leaf", "found", f"{scratch}/twice")
    assert twice.where("verified").count() == 2 * docs.count()
    assert merkle.prove_rows(rows.limit(0), "doc_id", "source", "leaf", "found", f"{scratch}/none").count() == 0


# -- word use by source -----------------------------------------------------------------
def test_perfect_hashes_number_keys_and_know_strangers():
    pick = np.random.default_rng(3)
    keys, strangers = (pick.integers(0, 2**64, 5000, dtype=np.uint64) for _ in range(2))
    shard = (keys % np.uint64(7)).astype(int)
    parts = []
    for number in range(8):  # the last one is empty
        own = keys[shard == number]
        words, bits, order = build(own)
        parts.append((words, bits, own[order]))
    table = PerfectHashes(parts)
    slots = table.find(keys, shard)
    assert sorted(slots) == list(range(5000)) and (table.keys[slots] == keys).all()
    assert (table.find(strangers, (strangers % np.uint64(8)).astype(int)) == -1).all()
    with pytest.raises(ValueError):
        build(np.array([5, 5], np.uint64))


def test_shares_of_large_counts_are_exact():
    counts, totals = np.array([0, 7, 4 * 10**12]), np.array([9 * 10**12])
    assert shares(counts, totals, 11).tolist() == [1 + 10**9 * (int(c) + 1) // (9 * 10**12 + 11) for c in counts]


def divergence_by_hand(rows: list[tuple]) -> set[tuple]:
    documents, used = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        documents[lang or ""].update(set(words))
        used[lang or "", source or ""].update(words)
    found = set()
    for lang, holding in documents.items():
        kept = [term for term, n in holding.items() if n >= 3]
        groups = {source: n for (of, source), n in used.items() if of == lang}

        def share(n):
            total = sum(n[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (n[t] + 1) // total for t in kept}

        whole, p = share(sum(groups.values(), Counter())), {source: share(n) for source, n in groups.items()}
        for source, n in groups.items():
            pairs = [(-sum((p[source][t] - q[t])**2 // q[t] for t in kept), other.encode()) for other, q in p.items() if other != source]
            terms = [(-((p[source][t] - whole[t])**2 // whole[t]), t.encode()) for t in kept if n[t] and p[source][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:5])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("limits", [{}, {"BROADCAST_TERMS": 1, "SHARD_TERMS": 4, "MOST_COUNTERS": 8}])
def test_divergence_equals_counting_by_hand(docs, made_up, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(f"reelstats.llm.divergence.{name}", value)
    got = source_divergence(docs, 3, 5).collect()
    assert {tuple(r) for r in got} == divergence_by_hand(made_up) and len(got) == len(set(got))
    assert source_divergence(docs.limit(0)).count() == 0


def test_registered_audits_return_their_columns(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    n = spark.read.parquet(f"{root}/documents.parquet").count()
    copies, proofs = queries.copy_groups(spark, root), queries.verified_documents(spark, root)
    assert copies.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"] and copies.count() == n
    assert proofs.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"] and proofs.count() == n
    assert queries.source_vocabularies(spark, root).columns == ["lang", "source", "part", "item", "value", "rank"]
