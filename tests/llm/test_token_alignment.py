"""Token alignment and its hash function against plain Python. All texts are made up for the tests."""

import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers

from wordmill.llm import token_alignment
from wordmill.llm.perfect_hash import PerfectHash

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["Plain words, and more of them.", "Plain  words\nand \n\n more\tof\r\nthem. ", " lead", "\n", " ", "don't <|endoftext|> </s> <s>", "naïve Übermut 東京 🎉🎉", "a b c",
       "x" * 3000, "▁under", "café ﬁn", "a\x00b\x1c c", "0x0A <0x0A>", "the the the", "", None, "last\r", "tab\t\tend\n x"]


def test_perfect_hash_numbers_keys_without_gaps():
    for n in (0, 1, 2, 100, 50_000):
        keys = np.random.default_rng(n).choice(10**12, n, replace=False)
        function = PerfectHash(keys)
        assert sorted(function.slots(keys).tolist()) == list(range(n)) and function.size == n
        assert function.slots(np.array([-5, 7])).max() < max(n, 1)


def _plain(texts):
    """Links from the byte range of every token of the whole text."""
    first = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, token_alignment.SECOND))
    decoder = {c: b for b, c in _bytes_to_characters().items()}
    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        one = [bytes(decoder[c] for c in first.id_to_token(i)) for i in a]
        two = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or {b"".join(one), b"".join(two)} != {(" " + text).encode()}:
            found.append(None)
            continue
        spans = []
        for parts in (one, two):
            ends = np.cumsum([len(p) for p in parts]).tolist()
            spans.append(list(zip([0, *ends[:-1]], ends)))
        links = [(i, j) for (s, e), i in zip(spans[0], a) for (t, f), j in zip(spans[1], b) if s < f and t < e]
        groups, cuts = [], sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        for low, high in zip([0, *cuts[:-1]], cuts):
            groups.append("|".join(",".join(str(i) for (s, e), i in zip(span, ids) if low <= s < high) for span, ids in zip(spans, (a, b))))
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    counts = Counter(pair for x in found if x for pair in set(x[3]))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [(0, 0, 0, 0, 0, 0, "") if x is None else
            (*x[:3], len(x[3]), sum(counts[p] == best[p[0]] for p in x[3]), sum(counts[p] for p in x[3]), x[4]) for x in found]


def _bytes_to_characters():
    """Bytes that are not printable in Latin-1 are written as the characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def test_alignment_equals_plain_python(spark):
    random = np.random.default_rng(5)
    words = ["the", "Unverständlichkeit", "tokens", "\n", "don't", "  ", "3.14159", "\t", "<b>", "\r\n", "été", ";)"]
    texts = ODD + ["".join(w + " " * int(random.integers(0, 2)) for w in random.choice(words, 30)) for _ in range(200)]
    rows = [(i % 210 if i % 7 else None, t, "x") for i, t in enumerate(texts)] + [(3, texts[0], "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(5)
    want = Counter((i, *x) for (i, _, _), x in zip(rows, _plain([t for _, t, _ in rows])))
    assert Counter(map(tuple, token_alignment.align_tokens(docs).collect())) == want
    assert Counter(map(tuple, token_alignment.align_tokens(docs, max_pairs=300).collect())) == want  # in several slices


def test_nothing_to_align(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [r.n_first for r in token_alignment.align_tokens(docs).collect()] == [0, 0]
    assert token_alignment.align_tokens(docs.where("false")).collect() == []
    broken = spark.sql("select 1L as doc_id, cast(x'61FF62' as string) as text")
    assert [tuple(r) for r in token_alignment.align_tokens(broken).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]
