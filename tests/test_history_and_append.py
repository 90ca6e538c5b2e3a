"""Post history and the append to an external mail table, against plain Python."""

import json
from collections import Counter, defaultdict

from wordmill.plans import drops, mail


def test_post_history(spark, sf001):
    landed = defaultdict(dict)
    for r in spark.read.parquet(f"{sf001}/post_drops.parquet").collect():
        if r.id and r.id.strip():
            texts = landed[r.id]
            old = texts.get(r.landed_at)
            texts[r.landed_at] = r.text if old is None else max(old, r.text or "")
    expected = set()
    for post, texts in landed.items():
        runs = []
        for moment in sorted(texts):
            if not runs or runs[-1][0] != texts[moment]:
                runs.append((texts[moment], moment))
        ends = [moment for _, moment in runs[1:]] + [None]
        expected |= {(post, k + 1, text, start, end) for k, ((text, start), end) in enumerate(zip(runs, ends, strict=True))}
    rows = [tuple(r) for r in drops.post_history(spark, sf001).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert any(row[1] > 1 for row in rows)


def test_append_keeps_every_message_line(spark, sf0001):
    expected = Counter()
    for r in spark.read.parquet(f"{sf0001}/mail_export.parquet").collect():
        try:
            message = json.loads(r.line)
        except ValueError:
            continue
        if isinstance(message, dict) and message.get("id") is not None:
            expected[message["id"], message.get("historyId"), message.get("raw"), tuple(message.get("labelIds") or ())] += 1
    table = mail.append_messages(spark, sf0001)
    assert Counter((r.id, r.historyId, r.raw, tuple(r.labelIds or ())) for r in table.collect()) == expected
    assert table.columns == ["historyId", "id", "internalDate", "labelIds", "raw", "sizeEstimate", "snippet", "threadId"]
