"""How the tokens of two vocabularies correspond, text by text and over a whole corpus.

Both tokenizers cut the same bytes. A token of the first is linked with each token of the second
whose bytes it overlaps. A first pass counts in how many documents each pair of ids is linked: the
distinct pairs get a minimal perfect hash, and dense vectors of counts, indexed by it, are summed
up a tree. A second pass aligns the documents again and looks the counts of their links up.
"""

from __future__ import annotations

import base64
import os
import pickle
import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.llm.perfect_hash import PerfectHash
from wordmill.llm.tables import materialise, read_table

FIRST = "byte_bpe_50k.tiktoken"
SECOND = "piece_bpe_32k.model"
#: How the first cuts a text before it looks for tokens.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_PAIRS = 8_000_000  # pairs of ids whose counts a task holds at once, on average: 25 bytes for each
COUNTS = ("n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum")
_BLOCK = 65_536  # counts in a row of a stored vector
_KNOWN = 400_000  # pieces of text that a task remembers
_CHUNK = 1_000_000  # bytes of text that are aligned at once, or one longer text

# Where no token goes on from other characters into a space or a line end, a text can be cut before these.
_UNIT = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
_SPACE = "▁"


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


class Aligner:
    """Aligns pieces of text, each once, and remembers them by a code.

    Without an ``index`` it keeps the pairs that a piece links. With one, a lookup of what pairs
    count, it keeps the sums over these and the groups as text.
    """

    def __init__(self, first: bytes, second: bytes, index=None):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, first.splitlines())}
        self.first = Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(b) for b in self.bytes])
        for token, i in ranks.items():
            self.sizes[0][i] = len(token)
        self.unit = re.compile(r"(?s).+") if any("\n" in p or _SPACE in p.lstrip(_SPACE) for p in pieces) else _UNIT
        self.space, self.index = self.second.piece_to_id(_SPACE), index
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.intact = np.zeros(0, bool)
        self.values = np.zeros((0, len(COUNTS)), np.int64)  # by code
        self.pairs, self.stops = np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.groups: list[str] = []

    def units(self, text: bytes | None) -> list[str]:
        try:
            return self.unit.findall(" " + text.decode()) if text else []
        except UnicodeDecodeError:
            return []

    def read(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the text and code, for each piece of ``texts``; none for texts whose bytes do not survive."""
        split = [self.units(text) for text in texts]
        flat = list(chain.from_iterable(split))
        if len(self.codes) > _KNOWN or len(self.pairs) > 10 * _KNOWN:
            self.forget()
        new = [u for u in dict.fromkeys(flat) if u not in self.codes]
        if new:
            self.learn(new)
        code = np.fromiter(map(self.codes.__getitem__, flat), np.int64, len(flat))
        owner = np.repeat(np.arange(len(texts)), [len(s) for s in split])
        whole = ~np.isin(owner, owner[~self.intact[code]])
        return owner[whole], code[whole]

    def learn(self, new: list[str]) -> None:
        one = list(map(self.first.encode_ordinary, new))
        # The second puts a space before what it is given, if that is not empty.
        two = self.second.encode([u[1:] if u[0] == " " else u for u in new], num_threads=1)
        two = [ids[1:] if u[0] != " " else ids or [self.space] for u, ids in zip(new, two, strict=True)]
        data = [u.encode() for u in new]
        intact = np.array([b"".join(map(self.bytes.__getitem__, ids)) == d for ids, d in zip(two, data, strict=True)])
        ids = [[x if fine else [] for x, fine in zip(side, intact, strict=True)] for side in (one, two)]
        n_tokens = [[len(x) for x in side] for side in ids]
        flat = [np.fromiter(chain.from_iterable(side), np.int64, sum(n)) for side, n in zip(ids, n_tokens, strict=True)]

        # All pieces in a row are one text. Between two neighbouring ends of tokens, of either
        # kind, lies the overlap of one pair.
        ends = [np.cumsum(size[x]) for size, x in zip(self.sizes, flat, strict=True)]
        piece_ends = np.cumsum([len(d) * bool(fine) for d, fine in zip(data, intact, strict=True)])
        cuts, common = _distinct(np.concatenate(ends)), np.intersect1d(*ends)
        linked = [x[np.searchsorted(e, cuts)] for x, e in zip(flat, ends, strict=True)]
        pairs, owner = linked[0] * len(self.bytes) + linked[1], np.searchsorted(piece_ends, cuts)
        per_piece = lambda where, weights=None: np.bincount(where, weights, len(new)).astype(np.int64)
        n_links, n_groups = per_piece(owner), per_piece(np.searchsorted(piece_ends, common))
        sums = [np.zeros(len(new), np.int64)] * 2
        if self.index is None:
            self.pairs = np.concatenate([self.pairs, pairs])
            self.stops = np.concatenate([self.stops, self.stops[-1] + np.cumsum(n_links)])
        else:
            function, known, leads, counts = self.index
            slots = function.slots(pairs)
            slots[known[slots] != pairs] = -1  # in no slot of this index: the last entry
            sums = [per_piece(owner, x[slots]) for x in (leads, counts)]
            names = []
            for x, e in zip(flat, ends, strict=True):
                name, stops = list(map(str, x.tolist())), (np.searchsorted(e, common) + 1).tolist()
                names.append([name[a] if b == a + 1 else ",".join(name[a:b]) for a, b in zip([0, *stops], stops, strict=False)])
            named, at = list(map("|".join, zip(*names, strict=True))), [0, *np.cumsum(n_groups).tolist()]
            self.groups += [";".join(named[a:b]) for a, b in pairwise(at)]
        self.values = np.concatenate([self.values, np.column_stack([*n_tokens, n_groups, n_links, *sums]).astype(np.int64)])
        self.intact = np.concatenate([self.intact, intact])
        self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new)), strict=True))


def _chunks(texts: pa.Array) -> Iterator[list[bytes | None]]:
    chunk, held = [], 0
    for text in texts:
        chunk.append(text.as_py())
        held += len(chunk[-1] or b"")
        if held > _CHUNK:
            yield chunk
            chunk, held = [], 0
    yield chunk


def _linked(vocabularies: tuple[bytes, bytes], most: int = 4_000_000):
    """Pairs of ids with the number of this task's documents that hold them linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*vocabularies)
        span = len(aligner.sizes[0]) * len(aligner.bytes)
        table = lambda keys, counts: pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["pair", "n"])
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def summed() -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(np.concatenate([k for k, _ in waiting]), return_inverse=True)
            return keys, np.bincount(place, np.concatenate([n for _, n in waiting]), len(keys)).astype(np.int64)

        for batch in batches:
            for chunk in _chunks(batch.column(0)):
                owner, code = aligner.read(chunk)
                different = _distinct(owner * len(aligner.codes) + code)  # the different pieces of each text
                owner, code = different // max(1, len(aligner.codes)), different % max(1, len(aligner.codes))
                first, size = aligner.stops[code], aligner.stops[code + 1] - aligner.stops[code]
                place = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
                waiting.append(np.unique(_distinct(np.repeat(owner, size) * span + aligner.pairs[place]) % span, return_counts=True))
                if sum(len(k) for k, _ in waiting) > 2 * most:
                    waiting = [summed()]
                    if len(waiting[0][0]) > most:
                        yield table(*waiting.pop())
        if waiting:
            yield table(*summed())

    return run


def _hashed(group: pa.Table) -> pa.Table:
    """The hash function of one slice of the pairs, and the pairs in the order of their slots."""
    pairs = group.column("pair").to_numpy()
    function = PerfectHash(pairs)
    ordered = np.empty_like(pairs)
    ordered[function.slots(pairs)] = pairs
    return pa.table({"function": pa.array([pickle.dumps(function)], pa.large_binary()).cast(pa.binary()),
                     "pairs": pa.array([ordered.tobytes()], pa.binary())})


def _vectors(function):
    """Dense vectors of counts by slot, in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-function.value.size // _BLOCK) * _BLOCK, np.int64)
        for batch in batches:
            slots = function.value.slots(batch.column("pair").to_numpy())
            total += np.bincount(slots, batch.column("n").to_numpy(), len(total)).astype(np.int64)
        blocks = [b for b in range(len(total) // _BLOCK) if total[b * _BLOCK : (b + 1) * _BLOCK].any()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks, pa.int64()), pa.array([total[b * _BLOCK : (b + 1) * _BLOCK].tobytes() for b in blocks], pa.binary())],
            names=["block", "counts"])

    return run


def _added(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
    total = np.zeros(_BLOCK, np.int64)
    for vector in group.column("counts"):
        total += np.frombuffer(vector.as_py(), np.int64)
    return pa.table({"branch": pa.array([key[0].as_py()], pa.int32()), "block": pa.array([key[1].as_py()], pa.int64()),
                     "counts": pa.array([total.tobytes()], pa.binary())})


def _summed_vectors(counted: DataFrame, function, size: int) -> np.ndarray:
    """Counts by slot, from ``(pair, n)``. A vector takes in twice as many rows as it has slots, so that
    vectors stay smaller than what they sum; they are added up a tree, sixteen at a time."""
    vectors = max(1, counted.count() // (2 * size))
    blocks = counted.coalesce(vectors).mapInArrow(_vectors(function), "block long, counts binary").select(
        F.spark_partition_id().alias("branch"), "block", "counts")
    while vectors > 1:
        vectors = -(-vectors // 16)
        blocks = blocks.withColumn("branch", F.pmod("branch", F.lit(vectors))).groupBy("branch", "block").applyInArrow(_added, blocks.schema)
    total = np.zeros(-(-size // _BLOCK) * _BLOCK, np.int64)
    for row in blocks.collect():
        total[row["block"] * _BLOCK : (row["block"] + 1) * _BLOCK] = np.frombuffer(row["counts"], np.int64)
    return total[:size]


def _looked_up(vocabularies: tuple[bytes, bytes], index):
    """Aligns documents and sums the counts of their links, as far as ``index`` holds them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*vocabularies, index.value)
        for batch in batches:
            row = 0
            for chunk in _chunks(batch.column(1)):
                owner, code = aligner.read(chunk)
                counts = [np.bincount(owner, aligner.values[code, k], len(chunk)).astype(np.int64) for k in range(len(COUNTS))]
                stops, codes = [0, *np.cumsum(np.bincount(owner, minlength=len(chunk))).tolist()], code.tolist()
                groups = [";".join([aligner.groups[c] for c in codes[a:b]]) for a, b in pairwise(stops)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(chunk)), *map(pa.array, counts), pa.array(groups, pa.string())], names=["id", *COUNTS, "groups"])
                row += len(chunk)

    return run


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", first_path: str | None = None,
                 second_path: str | None = None, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Align the tokens of two tokenizers in every document and weigh their links by the corpus.

    The first is a file of byte-level ranks as ``tiktoken`` reads them and encodes a space and the
    text; the second is a ``sentencepiece`` model that puts the space there itself. Paths are
    files on the machine that starts the job, by default ``FIRST`` and ``SECOND`` in the folder
    TOKENIZER_DIR. Names of special tokens are ordinary text.

    One row per input row: ``id_col``; ``n_first`` and ``n_second`` tokens; ``n_groups`` between the
    places where tokens of both end; ``n_links`` between overlapping tokens; ``count_sum``, the sum
    over links of the number of documents that link the same two ids; ``n_best``, the links whose
    number is the highest of their first id; and ``groups``, the ids as ``a1,a2|b1;a3|b2``. Texts that
    are null or empty, that are not UTF-8 or whose bytes a tokenizer changes have no tokens: zeros
    and an empty ``groups``. Ids may be null or repeat; other columns are ignored.

    Tasks hold the counts of ``max_pairs`` pairs at a time; of more pairs, each slice has a pass.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(first_path or os.path.join(folder, FIRST), "rb") as one, open(second_path or os.path.join(folder, SECOND), "rb") as two:
        vocabularies = one.read(), two.read()
    context = docs.sparkSession.sparkContext
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    counted = materialise(source.select("text").mapInArrow(_linked(vocabularies), "pair long, n long"), "pair-counts")
    distinct = materialise(counted.select("pair").distinct(), "pairs")
    slices = distinct.count() // max_pairs + 1
    slice_of = F.pmod(F.xxhash64("pair"), F.lit(slices))

    def counts_of(k: int) -> tuple[PerfectHash, np.ndarray, np.ndarray]:
        """The hash function of a slice; by slot, its pairs and how many documents link each."""
        made = distinct.where(slice_of == k).groupBy(slice_of).applyInArrow(_hashed, "function binary, pairs binary").collect()
        if not made:
            return PerfectHash(np.zeros(0, np.int64)), np.zeros(0, np.int64), np.zeros(0, np.int64)
        function, known = pickle.loads(made[0]["function"]), np.frombuffer(made[0]["pairs"], np.int64)
        shared = context.broadcast(function)
        return function, known, _summed_vectors(counted.where(slice_of == k), shared, len(known))

    aligner = Aligner(*vocabularies)
    best, second_size = np.zeros(len(aligner.sizes[0]), np.int64), len(aligner.bytes)
    for k in range(slices):
        held = function, known, counts = counts_of(k)
        np.maximum.at(best, known // second_size, counts)

    schema = T.StructType([source.schema["id"], *(T.StructField(n, T.LongType()) for n in COUNTS), T.StructField("groups", T.StringType())])
    passes = []
    for k in range(slices):
        function, known, counts = held if slices == 1 else counts_of(k)
        leads = (counts == best[known // second_size]).astype(np.int64)
        index = context.broadcast((function, np.append(known, -1), np.append(leads, 0), np.append(counts, 0)))
        passes.append(source.mapInArrow(_looked_up(vocabularies, index), schema))
        if slices > 1:
            passes[-1] = materialise(passes[-1], "alignment")
            index.destroy()
    if slices == 1:
        return passes[0].withColumnRenamed("id", id_col)
    # Each pass has a row for every document, with the counts of one slice. Equal rows stay as many.
    alike = [c for c in schema.names if c not in ("n_best", "count_sum")]
    summed = reduce(DataFrame.union, passes).groupBy(alike).agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"), (F.count("*") / slices).cast("int").alias("rows"))
    each = {c: (F.col(c) / F.col("rows")).cast("long") for c in ("n_best", "count_sum")}
    return (summed.withColumns(each).withColumn("rows", F.explode(F.array_repeat("rows", F.col("rows"))))
            .select(schema.names).withColumnRenamed("id", id_col))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of all documents, with a digest in place of the groups."""
    found = align_tokens(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best",
                        "count_sum", digest.alias("groups_sha256"))
