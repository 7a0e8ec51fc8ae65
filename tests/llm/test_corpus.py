"""Corpus operators against brute force, round trips and held-out labels, on small rows made for the tests."""

from __future__ import annotations

import io
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from reelstats.llm import queries
from reelstats.llm.components import connected_components
from reelstats.llm.decontamination import Items, benchmark_leaks, drop_leaks
from reelstats.llm.main_text import Page, main_text, read_page
from reelstats.llm.packing import PIECES, Encoder, hilbert_key, pack_documents
from reelstats.llm.repeats import _two_of_each_class, cut_repeats, repeated_passages
from reelstats.llm.resampling import fit, kth_largest, resample, weigh
from reelstats.llm.sharding import assign_shards, jump_hash
from reelstats.llm.simhash import keep_one, near_duplicates, tree_links
from reelstats.llm.top_k import top_matches
from reelstats.llm.url_rules import judge_urls
from reelstats.llm.warc import WarcError, decode_record, encode_record, read_archive, read_pages, write_archive, write_pages
from reelstats.llm.words import SPACED, slices


SPACES = re.compile(rb"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(n: int, seed: int) -> str:
    """Words without meaning, made up for these tests."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 6))) for _ in range(n))


PASSAGE, LONG = made_up(60, 1), made_up(20_000, 2)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long, tied and repeated rows, with a column that clashes with outputs."""
    texts = [None, "", " \n\t", "one", "two words", LONG, PASSAGE, made_up(30, 3) + " " + PASSAGE + "\n" + made_up(30, 4),
             made_up(200, 5), made_up(200, 5), made_up(200, 5) + " end", "x " * 400, "x " * 400, "É é <|endoftext|> it's 5%"]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[8], (None, PASSAGE, None, None, None), (None, None, None, None, None)]
    table = spark.createDataFrame(rows, DOCS)
    for name in ("shard", "log_weight", "head", "fingerprint", "place", "start"):
        table = table.withColumn(name, F.lit("clash"))
    return table


def test_shards_number_rows_and_move_only_into_a_new_one(odd, spark):
    rows = assign_shards(odd.union(odd).repartition(5), "doc_id", 3).toPandas()
    assert len(rows) == 2 * odd.count() and set(rows["grown_shard"][rows["grown_shard"] != rows["shard"]]) <= {3}
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    keys = np.arange(10_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    moved = (jump_hash(keys, 16) != jump_hash(keys, 17)).mean()
    assert 0.04 < moved < 0.08
    assert assign_shards(odd.limit(0), "doc_id", 3).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_key(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_hold_every_token_once(odd):
    path = queries.tokenizer_path()
    pieces = pack_documents(odd, path, 2, 256).toPandas()
    plain = Encoder(path).tokenizer
    wanted = sorted([*plain.encode(r.text or "", add_special_tokens=False).ids, 2] for r in odd.collect())
    joined = []
    for _, rows in pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id"):
        assert list(rows["offset"]) == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 256
        joined += [np.frombuffer(b"".join(rows["token_ids"]), "<u4")]
    flat, found = np.concatenate(joined).tolist(), []
    for row in pieces.sort_values(["sequence_id", "offset"]).itertuples():
        if row.start == 0:
            found.append(flat[:row.doc_tokens])
            flat = flat[row.doc_tokens:]
    assert sorted(found) == wanted and not flat


def test_words_tokenise_as_in_whole_texts():
    texts = ["it's 5's ''s %'s, don't. x≠y a%́b", "Ünï K İ ς Σ ΑΣ b　c 12ab34'll", "\x00\x1c a\x85b", None, "", LONG[:5000]]
    encoder = Encoder(queries.tokenizer_path())
    found = [ids.tolist() for part in slices(pa.array(texts, pa.string()), PIECES, 64) for ids in encoder.encode(part, 2)]
    assert found == [[*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def fingerprint(text: str | None) -> int:
    words = SPACES.findall((text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(odd):
    rows = {r.doc_id: r for r in near_duplicates(odd).where("doc_id is not null").collect()}
    prints = {r.doc_id: fingerprint(r.text) for r in odd.where("doc_id is not null").collect()}
    lead = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.product(prints, prints):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                lead[a] = min(lead[a], lead[b])
    assert {i: (r.fingerprint % 2**64, r.component_id) for i, r in rows.items()} == {i: (prints[i], lead[i]) for i in prints}
    kept = keep_one(odd).select("doc_id").toPandas()["doc_id"]
    assert sorted(kept.dropna()) == sorted(set(lead.values())) and keep_one(odd.limit(0)).count() == 0


def test_tree_finds_all_links():
    pick = random.Random(7)
    base = [pick.getrandbits(64) for _ in range(30)]
    values = list({b ^ sum(1 << k for k in pick.sample(range(64), pick.randint(0, 4))) for b in base for _ in range(20)})
    wanted = {(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 3}
    assert set(tree_links(values, 3)) == wanted


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 99), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 100: 99}


def test_repeated_passages_equal_brute_force(odd):
    texts = {r.doc_id: SPACES.findall((r.text or "").encode()) for r in odd.where("doc_id < 11").collect()}
    places: dict = {}
    for doc, words in texts.items():
        for i in range(len(words) - 49):
            places.setdefault(b" ".join(words[i:i + 50]), set()).add((doc, i))
    wanted = {(doc, i + k) for found in places.values() if len(found) > 1 for doc, i in found for k in range(50)}
    found = repeated_passages(odd.where("doc_id < 11")).collect()
    assert {(r.doc_id, w) for r in found for w in range(r.from_word, r.to_word)} == wanted
    cut = {r.doc_id: r.text for r in cut_repeats(odd).where("doc_id is not null").collect()}
    assert PASSAGE in cut[6] and PASSAGE not in cut[7] and cut[7].startswith(made_up(30, 3)) and cut[7].endswith(made_up(30, 4))
    assert cut[0] is None and cut[5] == LONG and cut[9] == "" and cut_repeats(odd).columns == odd.columns


def test_places_that_hold_a_part_of_a_passage_hide_no_other(spark):
    pick, passage = random.Random(11), made_up(150, 12).split()
    texts = {1: passage[20:80], 2: passage[35:75], 3: passage[20:80]}  # the second shares 40 words only
    for i in range(4, 60):
        start = pick.randrange(100)
        texts[i] = passage[start:start + pick.randint(27, 75)]
    texts = {i: [*made_up(30, 1000 + i).split(), *t, *made_up(30, 2000 + i).split()] for i, t in texts.items()}
    for some in ([1, 2, 3], list(texts)):
        places: dict = {}
        for doc in some:
            for i in range(len(texts[doc]) - 49):
                places.setdefault(tuple(texts[doc][i:i + 50]), []).append((doc, i))
        wanted = {(doc, i + k, n == 0) for found in places.values() if len(found) > 1 for n, (doc, i) in enumerate(found) for k in range(50)}
        found = repeated_passages(spark.createDataFrame([(i, " ".join(texts[i])) for i in some], "doc_id long, text string")).collect()
        assert {(r.doc_id, w, r.first) for r in found for w in range(r.from_word, r.to_word)} == wanted


def test_copies_leave_little_to_compare(spark):
    """200 copies of one text, some rows twice, in few and in many partitions."""
    text = made_up(150, 77)
    rows = [(i, text + (" end" if i % 50 == 0 else "")) for i in range(200)] + [(7, text), (8, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 40):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            found = repeated_passages(docs.repartition(5)).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", 8)
        words = {(r.doc_id, w, r.first) for r in found for w in range(r.from_word, r.to_word)}
        assert words == {(i, w, i == 0) for i in range(200) for w in range(150 + (i % 50 == 0))}


def test_texts_that_share_an_id_are_cut_without_failing(spark):
    rows = [(1, made_up(300, 78)), (2, made_up(300, 78)), (2, "short"), (2, None)]
    cut = cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in cut if r.text is not None) == [(1, rows[0][1]), (2, ""), (2, "short")] and len(cut) == 4


def test_only_two_suffixes_of_a_class_are_compared():
    rows = pa.RecordBatch.from_arrays(
        [pa.array([5] * 6), pa.array([1, 1, 2, 3, 3, 4]), pa.array([0] * 6), pa.array([b"a" * 16, b"a" * 16, b"a" * 16, b"a" * 16, b"b" * 8, b"a" * 16])],
        names=["head", "doc_id", "word", "stretches"])
    kept, later = _two_of_each_class(rows, 50)
    assert kept.column(1).to_pylist() == [1, 2, 3] and later.to_pydict()["doc_id"] == [3, 4]
    assert later.to_pydict()["to_word"] == [51, 51]


def test_leaks_verbatim_and_edited(spark, odd):
    pick = random.Random(5)
    items = [(i, made_up(40, 50 + i)) for i in range(8)]
    edited = [(100 + i, made_up(50, 300 + i) + " " + " ".join("new" if pick.random() < 0.15 else w for w in t.split()) + " tail") for i, t in items]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(edited, "doc_id long, text string"))
    tests = spark.createDataFrame([*items, (8, PASSAGE.upper()), (9, None), (10, ""), (11, "x"), (8, PASSAGE)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, tests).where("doc_id is not null").collect()}
    assert found == {(100 + i, i) for i in range(8)} | {(6, 8), (7, 8)}
    assert drop_leaks(docs, tests).where("doc_id >= 100 or doc_id in (6, 7)").count() == 0
    assert benchmark_leaks(docs, tests.limit(0)).count() == 0


def test_edited_copies_of_items_that_begin_alike_are_found(spark):
    opening, pick = made_up(12, 77), random.Random(6)  # questions and their edited copies, made up for this test
    items = [(i, f"{opening} {made_up(28, 1000 + i)}") for i in range(400)]
    edited = [(i, made_up(60, 5000 + i) + " " + " ".join("new" if pick.random() < 0.15 else w for w in t.split()) + " tail") for i, t in items]
    plain = [(1000 + i, f"{made_up(60, 9000 + i)} {opening} {made_up(60, 8000 + i)}") for i in range(400)]
    docs = spark.createDataFrame(edited + plain, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(found & {(i, i) for i, _ in items}) >= 396 and len(found) <= 400
    known = Items([t for _, t in items])
    known.keep_rarest(np.ones(len(known.vocabulary)))
    assert np.unique(known.gram, return_counts=True)[1].max() < 10  # no seed leads to all items


def test_resampling_on_held_out_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    found = resample(docs.select("doc_id", "text"), labels, "quality = 1 and toxic = 0").join(labels, "doc_id")
    share = {(r.quality, r.toxic): r.kept for r in found.groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1, 0] > 0.98 and share[0, 0] < 0.15 and share[1, 1] < 0.6  # some toxic labels have no toxic word


def test_long_documents_are_judged_like_short_ones(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(docs.select("doc_id", "text"), labels, "quality = 1 and toxic = 0")
    joined = (docs.join(labels, "doc_id").where("toxic = 0")
              .groupBy("quality", F.pmod(F.xxhash64("doc_id"), F.when(F.col("quality") == 1, 60).otherwise(10)))
              .agg(F.concat_ws("\n", F.collect_list("text")).alias("text")))  # about 50 documents, 20,000 words, in each
    kept = {r.quality: r.kept for r in weigh(joined, model).groupBy("quality").agg(F.avg((F.col("log_weight") >= model.cut).cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.9 and kept[0] < 0.05


def test_resampling_odd_rows(spark, odd):
    labels = spark.createDataFrame([(1, 1), (6, 1), (None, 1), (6, 1)], "doc_id long, quality int")
    assert resample(odd, labels, "quality = 1").count() == odd.count()
    assert resample(odd, labels.limit(0), "quality = 1").where("kept").count() == odd.count()
    assert resample(odd.limit(0), labels, "quality = 1").count() == 0
    values = spark.range(50_000).select((F.col("id") % 9973 * 1.5).alias("v"))
    ordered = sorted((i % 9973 * 1.5 for i in range(50_000)), reverse=True)
    assert [kth_largest(values, "v", k, 100) for k in (1, 777, 30_000)] == [ordered[0], ordered[776], ordered[29_999]]


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=12).round(1).tolist()) for i in range(900)] + [(900, None), (901, [None] * 12), (902, [float("nan")] * 12),
                                                                              (903, []), (950, []), (904, [1.0]), (None, [1.0] * 12), (5, [9.0] * 12)]
    rows = [r for r in rows if r[0] != 5] + [(5, [0.5] * 12)] * 2
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_matches(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect()}
    known = {i: np.floor(1024 * np.array([*v, *[0.0] * (12 - len(v))])).astype(int) for i, v in rows
             if i is not None and v is not None and None not in v and not np.isnan(v).any()}
    wanted = {}
    for q in (i for i in known if i % 50 == 0):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:10]
        wanted |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert found == wanted
    empty = spark.createDataFrame([(1, []), (2, [])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_matches(empty, "vec_id = 1").collect()] == [(1, 1, 2, 0)]


def test_main_text_leaves_page_furniture_out(spark):
    page = """<html><head><title>no</title></head><body class="has-sidebar"><header>no</header><div class="cookie-notice">no</div>
      <div id="content"><h1>Title &amp;\n more</h1><p>First&nbsp;one<br>goes <b>on</b> &lt;here&gt;<p>Second %s
      <form>no</form><div class="ad">no</div></div><ul><li><a href=x>%s</a></ul><div id="comments"><p>%s</p></div><footer>no"""
    full = page % ("text " * 50, "link " * 9, "no " * 200)
    short = page % ("text", "link " * 90, "no " * 200)
    rows = [(1, "http://a.b/1", full), (2, "http://a.b/2", full), (3, "http://a.b/3", short), (4, None, None), (5, "x", ""), (1, "http://a.b/1", full)]
    found = sorted((r.page_id, r.text) for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    start = "Title & more\nFirst one goes on <here>\nSecond "
    assert found == [(1, start + " ".join(["text"] * 50))] * 2 + [(2, start + " ".join(["text"] * 50)), (3, start + "text"), (4, ""), (5, "")]
    assert Page('<a "' * 3000).blocks and Page("").text([]) == ""


def test_main_text_takes_nested_and_split_articles_whole():
    links = "<ul>" + "<li><a href=x>another page</a>" * 9 + "</ul>"
    body, more = "long text " * 60, "more text " * 40
    nested = f"<body><div class=post><h1>Title</h1><p>Intro</p><div class=wrap><div class=body><p>{body}</p></div></div></div>{links}</body>"
    split = f"<body><div class=post><div class=one><p>{body}</p></div><div class=two><p>{more}</p></div></div>{links}</body>"
    marked = f"<body><p>Welcome to this site</p><main><h1>Title</h1><article><p>{body}</p></article></main></body>"
    assert Page(nested).text([]) == f"Title\nIntro\n{body.strip()}" == Page(nested).text([">body>div.post>div.wrap>div.body"])
    assert Page(split).text([]) == f"{body.strip()}\n{more.strip()}"
    assert Page(marked).text([]) == f"Title\n{body.strip()}"


def test_main_text_keeps_sections_named_like_furniture():
    body = ("long text " * 60).strip()
    kept = ['<section id="related-work"><h2>Related work</h2><p>Few.</p></section>', '<h2 id="social-history">Social history</h2>',
            '<p class="notice-period">Three months.</p>', '<h2 class="header">Next</h2>', f'<section id="notices"><p>{body}</p></section>']
    left = ['<div class="related-posts"><a href=x>another page</a></div>', '<div class="td-social-sharing"><a href=x>send</a></div>',
            f'<div id="comments"><p>{body}</p></div>', '<div class="cookie-notice">We use cookies</div>', '<div id="share">Share</div>']
    found = Page(f"<article><p>{body}</p>{''.join(k + x for k, x in zip(kept, left))}</article>").text([])
    assert found.split("\n") == [body, "Related work", "Few.", "Social history", "Three months.", "Next", body]
    for name in ("has-sidebar", "content-sidebar-wrap"):
        assert Page(f'<body><div class="{name}"><p>{body}</p></div></body>').text([]) == body


def test_main_text_survives_open_heads_and_forms_around_the_page():
    body, search = ("long text " * 60).strip(), "<form><label>Search this site</label><input name=q></form>"
    page = f"<div class=post><h1>Title</h1><p>{body}</p></div><div class=side>{search}</div>"
    assert read_page(f"<html><head><title>no</title><meta charset=utf-8><style>no</style><body>{page}").text([]) == f"Title\n{body}"
    assert read_page(f"<body><form id=all>{page}</form></body>").text([]) == f"Title\n{body}"
    assert read_page("<body><form id=all><article><p>Few words.</p></article></form></body>").text([]) == "Few words."
    contact = f"<form><p>{'Write to us. ' * 9}</p><textarea>no</textarea></form>"
    assert read_page(f"<body><article><p>{body}</p>{contact}</article></body>").text([]) == body


def test_main_text_keeps_formulas_and_short_sections():
    math = "<p>where <math><semantics><mi>x</mi><annotation encoding='application/x-tex'>no</annotation></semantics></math> is small</p>"
    notices = '<section id="notices"><h2>Notices</h2><p>Few words.</p></section>'
    found = read_page(f"<article><p>{'long text ' * 60}</p>{math}{notices}</article>").text([])
    assert found.split("\n")[1:] == ["where x is small", "Notices", "Few words."]


def test_main_text_takes_clashing_columns_long_pages_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "http://a.b/1", f"<article><p>{LONG}</p></article>", 1, 1)], "page_id int, url string, html string, text int, host int")
    found = main_text(rows)
    assert found.columns == ["page_id", "url", "host", "text"] and found.first()["text"] == LONG
    assert main_text(rows.limit(0)).count() == 0


def test_warc_round_trip(spark, scratch):
    rows = [(3, "http://a/\r\nx", "same " * 40), (2, "http://b", "same " * 40), (5, None, "same " * 40), (6, "http://c", "é"), (7, "http://d", "é"),
            (8, "http://e", None), (9, "http://f", ""), (None, "http://g", "same " * 40), (10, "http://h", LONG)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in read_pages(write_pages(pages, f"file://{scratch}/warc")).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {2: None, 3: 2, 5: 2, 6: None, 7: None, 8: None, 9: None, 10: None, None: 2}
    assert found[10].payload.decode() == LONG and found[3].payload is None and found[3].payload_bytes == 200 and found[3].record_type == "revisit"


def test_damaged_archives_are_refused():
    headers = {"WARC-Record-ID": "<urn:x:1>", "WARC-Date": "2020-01-01T00:00:00Z"}
    records = [encode_record("resource", headers, made_up(90, i).encode()) for i in range(300)]
    out = io.BytesIO()
    assert write_archive(out, iter(records)) == 300
    assert [b for _, b in read_archive(io.BytesIO(out.getvalue()), 100)] == [decode_record(r)[1] for r in records]
    for broken in (records[0][:-3], records[0].replace(b"WARC/1.1", b"HTTP/1.1"), records[0].replace(b"Content-Length", b"Other")):
        with pytest.raises(WarcError):
            decode_record(broken)
    with pytest.raises(WarcError):
        list(read_archive(io.BytesIO(out.getvalue()[:-5])))


def test_url_rules(spark):
    rules = spark.createDataFrame(queries.SITE_RULES + [(None, "/", "block")], "host string, path string, verdict string")
    cases = {"http://A.NET/x": ("net", "block"), "http://m.example.net/en/1?q": ("example.net", "allow"), "http://example.net": (None, "allow"),
             "http://example.net/de/": ("net", "block"), "http://example.com/de/#a": ("example.com", "block"), "x": (None, "allow"),
             "http://notexample.com/de/": (None, "allow"), "http://a.org/fr/?://": ("org", "allow"), None: (None, "allow"), "": (None, "allow")}
    urls = spark.createDataFrame([(u,) for u in cases] * 2, "url string")
    assert {r.url: (r.rule_host, r.verdict) for r in judge_urls(urls, rules).collect()} == cases
    assert judge_urls(urls, rules).count() == 2 * len(cases) and judge_urls(urls, rules.limit(0)).where("verdict = 'allow'").count() == 2 * len(cases)


def test_url_rules_take_hosts_of_many_labels_and_odd_tables(spark):
    rules = spark.createDataFrame(queries.SITE_RULES, "host string, path string, verdict string")
    urls = spark.createDataFrame([("http://" + "a." * 100_000 + "example.com/de/" + "x" * 100_000, 1)], "url string, host int")
    assert judge_urls(urls, rules).select("rule_host", "verdict").collect() == [("example.com", "block")]
    assert judge_urls(urls.limit(0), rules).count() == 0


def test_url_rules_equal_brute_force(spark):
    pick = random.Random(5)  # hosts and rules made up for this test

    def name(most: int) -> str:
        return ".".join(pick.choices(["a", "b", "co"], k=pick.randint(1, most)))

    rules = {(name(3), "/" + pick.choice(["", "x", "x/", "xy"])): pick.choice(["allow", "block"]) for _ in range(25)}
    urls = {f"http://{name(5)}/{pick.choice(['', 'x', 'x/y', 'xyz', 'z'])}" for _ in range(300)}

    def best(url: str) -> tuple:
        host, _, path = url[7:].partition("/")
        fit = [(len(h), len(p), h, p) for h, p in rules if ("." + host).endswith("." + h) and f"/{path}".startswith(p)]
        return (*max(fit)[2:], rules[max(fit)[2:]]) if fit else (None, None, "allow")

    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"),
                       spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string"))
    assert {r.url: (r.rule_host, r.rule_path, r.verdict) for r in found.collect()} == {u: best(u) for u in urls}


def test_pipeline_stages_take_odd_and_empty_tables(spark, odd, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs_after = stage(spark, docs, root)
            assert docs_after.columns == docs.columns, name
            docs = docs_after.checkpoint()
        corpus_pipeline.STAGES[-1][1](spark, docs, root).count()


def test_slices_keep_words_apart():
    found = [part.data[a:b].tobytes() for part in slices(pa.array(["ab", None, "c d", "", "e"]), SPACED) for a, b in zip(part.starts, part.ends)]
    assert found == [b"ab", b"c", b"d", b"e"]
