"""Pages, URL filters, tool calls, mixing, packing and search. All rows are made up for the tests."""

import json
import math
import os
import zlib
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from wordmill.llm import main_text, mixing, neighbours, packing, tool_calls, url_filters


def test_main_text_at_the_path_of_the_host(spark):
    page = lambda text, side: (f"<body><nav>menu</nav><div class='box1'>{side}</div><div class='story7'><p>{text} &amp; co<p>b <b>c</b></div>"
                               "<div class='cookie-notice'>we use</div><section id=comments><p>first!</p></section></body>")
    long = "word " * 50
    rows = [(i, "http://a.example/x", page(long, "")) for i in range(3)] + [(3, "http://a.example/y", page("short", long)),
            (4, None, "<p>only\n text"), (5, "http://b.example", None), (6, "http://b.example", ""), (6, "x", "<script>a</script>t<!-- n -->")]
    got = sorted(main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect(), key=lambda r: (r.page_id, r.text))
    assert [r.text for r in got[3:]] == ["short & co\nb c", "only text", "", "", "t"]
    assert got[0].text == f"{long}& co\nb c"


def test_article_in_sibling_containers(spark):
    one, two = "first half " * 30, "other half " * 30
    page = lambda a, b: f"<body><p>top</p><div class=story1><p>{a}</div><div class=ad>buy</div><p>more from us</p><div class=story2><p>{b}</div></body>"
    rows = [(i, "http://a.example/x", page(one, two)) for i in range(3)] + [(3, "http://a.example/y", page(one, "")), (4, None, page(two, one))]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    one, two = one.strip(), two.strip()
    assert got == {0: f"{one}\n{two}", 1: f"{one}\n{two}", 2: f"{one}\n{two}", 3: one, 4: f"{two}\n{one}"}


def test_paragraphs_in_containers_keep_their_common_one():
    page = "<body><p>top</p><div class=wrap><div>some words</div><div>and others</div></div>"
    assert main_text.main_text(page) == ("some words\nand others", ">body>div.wrap")


def test_url_filter_as_of_each_capture(spark):
    day = lambda n: datetime(2026, 1, 1) + timedelta(days=n)
    entries = [("spam", "Bad.example", True, day(10)), ("spam", "bad.example", False, day(50)), ("spam", "bad.example", True, day(90)),
               ("ads", "x.bad.example", True, day(0)), ("ads", None, True, day(0))]
    urls = ["https://x.bad.example/p", "http://user@BAD.example:80/", "http://notbad.example", "nothing", None]
    captures = [(i * 1000 + n, u, day(n), "c") for i, u in enumerate(urls) for n in range(0, 120, 10)] + [(None, urls[0], None, "c")]
    got = url_filters.filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, host string"),
        spark.createDataFrame(entries, "list_name string, domain string, listed boolean, dated timestamp")).collect()
    spam = lambda n: ["spam"] if 10 <= n < 50 or n >= 90 else []
    want = {i * 1000 + n: (["ads"] if i == 0 else []) + spam(n) if i < 2 else [] for i in range(5) for n in range(0, 120, 10)} | {None: []}
    assert {r.page_id: r.lists for r in got} == want and len(got) == len(captures)
    assert all(r.blocked == bool(r.lists) for r in got)


def test_tool_calls(spark):
    schema = json.dumps({"type": "object", "properties": {"n": {"type": "integer", "maximum": 9}}, "required": ["n"], "additionalProperties": False})
    calls = [(1, 5, "c", "b", "f", '{"n": 1}'), (1, 9, "b", "a", "f", '{"n": 99, "z": 1}'), (1, 3, "a", None, "f", "{}"), (1, 4, "a", None, "f", "{}"),
             (1, 1, "p", "q", "f", "["), (1, 2, "q", "p", "g", None), (None, 1, "a", None, "f", "{}")]
    calls += [(2, i, f"k{i}", f"k{i - 1}", "f", '{"n": 2}') for i in range(40)]
    results = [(1, 6, "c", "é"), (1, 7, "lost", "r")]
    got = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, after string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("f", schema)], "name string, schema string")).collect()
    one = {r.call_id: (r.depth, r.status, r.errors) for r in got if r.conv_id == 1}
    assert one == {"a": (0, "unanswered", ["$.n: missing"]), "b": (1, "unanswered", ["$.n: out of bounds", "$.z: unknown"]), "c": (2, "linked", []),
                   "p": (None, "cyclic", ["arguments are not JSON"]), "q": (None, "cyclic", ["no such tool"]), "lost": (None, "orphan", [])}
    assert [r.depth for r in got if r.conv_id == 2] == list(range(40))
    assert next(r.record for r in got if r.call_id == "c") == '{"arguments":{"n":1},"id":"c","name":"f","result":"é"}'


def test_mixing_meets_targets(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    got = mixing.mixing_rates(docs, labels).toPandas()
    assert len(got) == docs.count() and (got.rate >= 0).all()
    for domain, share in mixing.TARGETS.items():
        tokens = got.n_words * got[domain]
        assert abs((tokens * got.rate).sum() - share * tokens.sum()) < 0.001 * got.n_words.sum()


def test_documents_taken_meet_the_targets(spark, monkeypatch):
    """Each document is of one domain, whose rate is near a whole number."""
    wanted = {"clean": 0.95, "poor": 1.08, "toxic": 0.08}
    names = list(wanted)
    judged = lambda texts: (np.ones(len(texts)), np.array([[float(t.as_py().decode() == n) for n in names] for t in texts]).reshape(-1, 3))
    monkeypatch.setattr(mixing, "fit_domains", lambda docs, labels: judged)
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, names)), (F.col("id") % 3 + 1).cast("int")).alias("text"),
                                      F.lit("kept").alias("_copies"), F.array(F.lit(1)).alias("chance"))
    got = mixing.mix_documents(docs, docs, wanted)
    assert got.schema == docs.schema
    taken = {r.text: r["count"] for r in got.groupBy("text").count().collect()}
    assert all(abs(taken.get(domain, 0) - 10_000 * rate) < 150 for domain, rate in wanted.items())
    assert mixing.mix_documents(docs.select(F.lit(None).cast("long").alias("doc_id"), "text"), docs, wanted).count() == 30_000


def test_domains_of_unseen_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    unseen = labels.where("doc_id % 4 = 0").toPandas().set_index("doc_id").toxic
    got = mixing.mixing_rates(docs, labels.where("doc_id % 4 <> 0")).toPandas().set_index("doc_id").toxic
    assert ((got[unseen.index] > 0.5) == (unseen == 1)).mean() > 0.88


def test_mixing_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert mixing.mixing_rates(docs, labels).count() == 3
    assert mixing.mixing_rates(docs.where("false"), labels).count() == 0


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    texts = [None, "", "It's É. é.. ,x 12,3. don't <|endoftext|>", "One, two. ÇÊ!! a\x1cb ǅ", *("word, " * n for n in range(0, 90, 7))]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    got = packing.pack_documents(docs, capacity=40).collect()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in got if r.doc_id == i)
        cut = [ids[k : k + 40] for k in range(0, len(ids), 40)]
        assert pieces == [(k, 40 * k, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for k, c in enumerate(cut)]
    places = sorted((r.sequence_id, r.offset, r.length) for r in got)
    for (s, o, n), (t, p, _) in zip(places, places[1:], strict=False):
        assert p == (o + n if s == t else 0)
    assert len({r.sequence_id for r in got}) <= math.ceil(sum(r.length for r in got) / 40) + 1
    assert packing.pack_documents(docs.where("false")).count() == 0


def test_pack_lengths_keeps_every_piece():
    random = np.random.default_rng(3)
    for _ in range(60):
        capacity = int(random.choice([10, 50, 2048]))
        counts = Counter({int(n): int(random.choice([1, 2, 3, 50, 10**6])) for n in random.integers(1, capacity + 1, 30)})
        plan, back = packing.pack_lengths(dict(counts), capacity), Counter()
        for lengths, copies in plan:
            assert sum(lengths) <= capacity and copies > 0
            for n in lengths:
                back[n] += copies
        assert back == counts


def test_neighbours_of_a_small_table_are_exact(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.normal(size=4).tolist(), 1) for i in range(30)] + [(100 + i, [1.0, 2.0, 3.0, 4.0], 1) for i in range(20)]
    odd = [(200, None, 1), (201, [0.0] * 4, 1), (202, [float("nan")] * 4, 1), (203, [1.0, None, 1.0, 1.0], 1), (None, [1.0] * 4, 1), (204, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    got = neighbours.nearest_vectors(table, F.col("vec_id") % 10 == 0).collect()
    for q, v, _ in (r for r in rows if r[0] % 10 == 0):
        near = sorted((math.dist(v, w), i) for i, w, _ in rows if i != q)[:10]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == q)
        assert [(k, i) for k, i, _ in mine] == [(k + 1, i) for k, (_, i) in enumerate(near)]
        assert np.allclose([s for *_, s in mine], [s for s, _ in near])
    assert {r.query_id for r in got} == {i for i, *_ in rows if i % 10 == 0}
    assert neighbours.nearest_vectors(table.where("false"), F.lit(True)).count() == 0


def test_forest_recall(spark, sf001):
    table = spark.read.parquet(f"{os.path.dirname(sf001)}/sf0.1/embeddings.parquet")
    got = neighbours.nearest_vectors(table, F.col("vec_id") % 100 == 0).groupBy("query_id").agg(F.collect_set("vec_id").alias("x")).collect()
    rows = table.toPandas()
    vectors, ids, found = np.stack(rows.embedding).astype(float), rows.vec_id.to_numpy(), []
    for r in got:
        distance = np.linalg.norm(vectors - vectors[ids == r.query_id][0], axis=1)
        distance[ids == r.query_id] = np.inf
        found.append(len(set(ids[np.argsort(distance)[:10]].tolist()) & set(r.x)) / 10)
    assert len(found) == 20 and np.mean(found) >= 0.9
