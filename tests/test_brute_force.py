"""Jobs compared with plain-Python versions of their rules over the sf0.001 tables."""

import base64
import collections
import json
import os
import re

import pandas as pd
import regex

from wordmill.plans import drops, mail, streams, tweets

SENT = regex.compile(r"[^ \t\r\n][^\n]*?(?:[.!?][ \t\r\n]|\n|\Z)")
TOK = regex.compile(r"[\p{L}\p{N}]+(?:['._:@-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\r\n]")


def sentences(text):
    return [] if text is None else [m.group(0).rstrip(" \t\r\n") for m in SENT.finditer(text)]


def tokens(sentence):
    return [m.group(0) for m in TOK.finditer(sentence)]


def decode(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def label(score):
    return "positive" if score > 0 else "negative" if score < 0 else "neutral"


def table(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def lexicon(d):
    return dict(table(d, "lexicon")[["word", "polarity"]].values)


def test_tweet_sentiment(spark, sf0001):
    lex = lexicon(sf0001)
    tw = table(sf0001, "tweets").drop_duplicates("Tweet_Id")
    want = set()
    for i, t in zip(tw.Tweet_Id, tw.Tweet_text):
        for k, s in enumerate(sentences(t)):
            score = sum(lex.get(x.lower(), 0) for x in tokens(s))
            want.add((i, k, s, score, label(score)))
    assert {tuple(r) for r in tweets.tweet_sentiment_rows(spark, sf0001).collect()} == want


def test_word_count_and_total_length(spark, sf0001):
    texts = [t for t in table(sf0001, "post_drops").text if t is not None]
    lines = [line for t in texts for line in t.split("\n")]
    counts = collections.Counter()
    for line in lines:
        words = [""] if line == "" else ([] if line.rstrip(" ") == "" else line.rstrip(" ").split(" "))
        counts.update(words)
    assert {(r.word, r["count"]) for r in drops.word_count(spark, sf0001).collect()} == set(counts.items())
    want = (len(lines), sum(len(x) for x in lines), sum(len(x.encode("utf-16-le")) // 2 for x in lines))
    assert tuple(drops.total_length(spark, sf0001).first()) == want


def test_tags_and_lemmas(spark, sf0001):
    tc = table(sf0001, "tagged_corpus")
    tc["lw"] = tc.word.str.lower()

    def most(df, key, val):
        c = df.groupby([key, val]).size().reset_index(name="n").sort_values(["n", val], ascending=[False, True])
        return dict(c.drop_duplicates(key)[[key, val]].values)

    exact, lower, lemma = most(tc, "word", "pos"), most(tc, "lw", "pos"), most(tc[tc.lemma.notna()], "lw", "lemma")
    for r in tweets.tag_parts_of_speech(spark, sf0001).collect():
        assert r.pos == exact.get(r.token, lower.get(r.token.lower(), "NN"))
    for r in tweets.lemmatize(spark, sf0001).collect():
        assert r.lemma == lemma.get(r.token.lower(), r.token)


def test_post_store_merge(spark, sf0001):
    pdp = table(sf0001, "post_drops")
    pdp = pdp[pdp.id.notna() & (pdp.id.str.strip() != "")]
    last = pdp.groupby("id").landed_at.max()
    got = {r.id: pd.Timestamp(r.landed_at) for r in drops.post_store_merge(spark, sf0001).collect()}
    assert got == {i: t.tz_convert(None) for i, t in last.items()}


def test_stream_sentiment_by_hour(spark, sf0001):
    lex = lexicon(sf0001)
    tr = table(sf0001, "topic_records").drop_duplicates(["topic", "partition", "offset"])
    agg = collections.defaultdict(lambda: [0, set()])
    rv = tr[tr.topic == "reviews.raw"]
    for p, o, ts, v in zip(rv.partition, rv.offset, rv.timestamp, rv.value):
        for s in sentences(decode(v)):
            key = (ts.tz_convert(None).floor("h"), label(sum(lex.get(x.lower(), 0) for x in tokens(s))))
            agg[key][0] += 1
            agg[key][1].add((p, o))
    want = {(k[0], k[1], a[0], len(a[1])) for k, a in agg.items()}
    got = {(pd.Timestamp(r.hour), r.sentiment, r.sentences, r.records)
           for r in streams.stream_sentiment_by_hour(spark, sf0001).collect()}
    assert got == want


def test_mail_ingest_and_search(spark, sf0001):
    me = table(sf0001, "mail_export")
    msgs = {}
    for f, n, line in zip(me.export_file, me.line_no, me.line):
        try:
            o = json.loads(line)
        except ValueError:
            continue
        if not isinstance(o, dict) or o.get("id") is None:
            continue
        key = (int(o["historyId"]) if str(o.get("historyId") or "").isdigit() else -1, f, n)
        if o["id"] not in msgs or msgs[o["id"]][0] < key:
            msgs[o["id"]] = (key, o)

    def sender(raw):
        if raw is None:
            return None
        text = base64.urlsafe_b64decode(raw + "=" * (-len(raw) % 4)).decode("utf-8", "replace")
        for h in text.split("\r\n\r\n", 1)[0].split("\r\n"):
            if h.lower().startswith("from:"):
                m = re.search(r"<([^>]*)>", h[5:])
                return (m.group(1) if m else h[5:]).strip().lower()
        return None

    landed = {r.id: r for r in mail.mailbox_ingest(spark, sf0001).collect()}
    assert set(landed) == set(msgs)
    for i, (_, o) in msgs.items():
        assert (landed[i].historyId, landed[i].sender) == (o["historyId"], sender(o.get("raw")))
    found = {r.id for r in mail.mailbox_search(spark, sf0001).collect()}
    assert found == {i for i, (_, o) in msgs.items()
                     if sender(o.get("raw")) == "alerts@notify.belba.example" and "UNREAD" in (o.get("labelIds") or [])}
