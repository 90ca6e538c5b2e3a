"""Packing documents into token sequences of a fixed length.

Documents are tokenised and cut where they exceed a sequence. How many pieces there are of each
length decides everything else, and there are at most as many lengths as a sequence has tokens:
the packing is worked out on these counts, then every piece finds its place by its rank among
the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.llm.tables import materialise, read_table

SEQUENCE = 2048
VOCABULARY = "word_bpe_49k.json"

# ASCII marks between a letter and the end of a word: as a word of their own, they leave fewer
# different words to look up.
_MARK = rb"[!-/:-@\[-`{-~]"
_ENDING = re.compile(_MARK + rb"(?:(?<=[a-z].)|(?<=\xc3[\x9f-\xb6\xb8-\xbf].))" + _MARK + rb"*(?=[\x20\x09-\x0d]|\Z)")


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers; forgets all when ``most`` are known."""

    def __init__(self, tokenizer_json: str, most: int = 500_000):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most
        self.model = self.tokenizer.model
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace").lower()
        if text.isalpha() and (text.isascii() or max(text) < "\u0300"):
            # One run of letters in normal form is one piece for the vocabulary.
            plain = text if text.isascii() else self.as_bytes.pre_tokenize_str(text)[0][0]
            ids = [t.id for t in self.model.tokenize(plain)]
        else:
            ids = self.tokenizer.encode(word.decode(errors="replace"), add_special_tokens=False).ids
        if len(self) >= self.most:
            self.clear()
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def of(self, text: bytes) -> bytes:
        """Ids of a whole text. White space always separates tokens, so words are looked up."""
        if b"<|" in text:  # may hold the name of a special token, whose case matters
            return np.array(self.tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, _ENDING.sub(rb" \g<0>", text.lower()).split()))


def _pieces(tokenizer_json: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_json)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = words.of(text.as_py() or b"") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["id", "piece", "start", "length", "ids_crc32"])

    return run


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for ``counts`` pieces of each length: ``(lengths in a sequence, how many such)``.

    First the dominance rules of Martello and Toth fix sets that some optimal packing holds: a
    piece that no other fits beside, alone; a piece with one that fills its sequence exactly, or
    with the largest that fits where no two would. Best-fit decreasing packs what remains.
    """
    left = Counter({n: c for n, c in counts.items() if c})
    sizes, packed = sorted(left), []

    def fix(lengths: tuple[int, ...], copies: int) -> None:
        packed.append((lengths, copies))
        for n in lengths:
            left[n] -= copies
            if not left[n]:
                sizes.remove(n)

    for n in sorted(left, reverse=True):
        while left[n]:
            room = capacity - n
            others = sizes[: bisect_left(sizes, room + 1)]
            if others and others[-1] == n and left[n] == 1:
                others.pop()
            if not others:
                fix((n,), left[n] if 2 * n > capacity else 1)
                continue
            best, low = others[-1], others[0]
            spare = left[low] - (low == n)
            two = low * 2 if spare > 1 else low + others[1] if len(others) > 1 else capacity + 1
            if best != room and two <= room:
                break
            fix((n, best), left[n] // 2 if best == n else min(left[n], left[best]))

    # Sequences with room left: groups of the same content, found by their room.
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(lengths: tuple[int, ...], copies: int, free: int) -> None:
        if copies:
            if not room[free]:
                insort(rooms, free)
            room[free].append((lengths, copies))

    for n in sorted(sizes, reverse=True):
        count = left[n]
        while count:
            at = bisect_left(rooms, n)
            free = rooms[at] if at < len(rooms) else capacity
            lengths, copies = room[free].pop() if at < len(rooms) else ((), count)
            if at < len(rooms) and not room[free]:
                rooms.pop(at)
            each = free // n
            full = min(copies, count // each)
            put(lengths + (n,) * each, full, free - each * n)
            count -= full * each
            copies -= full
            if copies and count and count < each:
                put(lengths + (n,) * count, 1, free - count * n)
                count, copies = 0, copies - 1
            if lengths:
                put(lengths, copies, free)
    return packed + [group for groups in room.values() for group in groups]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length the runs of its places: first rank, first sequence and offset, by rank."""
    runs, ranks, sequence = defaultdict(list), Counter(), 0
    for lengths, copies in plan:
        offset = 0
        for n in lengths:
            runs[n].append((ranks[n], sequence, offset))
            ranks[n] += copies
            offset += n
        sequence += copies
    return {n: np.array(x, np.int64) for n, x in runs.items()}


def _placed(places: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for n in np.unique(lengths):
                own, runs = lengths == n, places[int(n)]
                run_of = np.searchsorted(runs[:, 0], ranks[own], side="right") - 1
                sequence[own] = runs[run_of, 1] + ranks[own] - runs[run_of, 0]
                offset[own] = runs[run_of, 2]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(sequence), pa.array(offset)],
                                             names=[*names, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE,
                   tokenizer_path: str | None = None, end_id: int = 0) -> DataFrame:
    """Place every document in token sequences of at most ``capacity`` tokens, in as few as it can.

    A document is the ids of its text followed by ``end_id``; a null or empty text is ``end_id``
    alone. Only a document longer than a sequence is cut. One row per piece: ``id_col``, ``piece``
    (from 0), ``start`` (the document's tokens before it), ``length``, ``ids_crc32`` (checksum of its
    ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place there; a
    sequence has no gaps). Ids may be null or repeat: each row is a document of its own. Other
    columns are ignored. ``tokenizer_path`` is a vocabulary file of the ``tokenizers`` library on
    the machine that starts the job, by default ``VOCABULARY`` in the folder TOKENIZER_DIR.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    long = lambda name: T.StructField(name, T.LongType())
    piece = [source.schema["id"], T.StructField("piece", T.IntegerType()), long("start"), long("length"), long("ids_crc32")]
    cut = source.mapInArrow(_pieces(vocabulary, capacity, end_id), T.StructType(piece))
    pieces = materialise(cut.withColumn("part", F.spark_partition_id()), "pieces")

    # Ranks among pieces of one length: counts by part first, so no length meets in one task.
    parts = materialise(pieces.groupBy("length", "part").count(), "piece-counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    lengths = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _places(pack_lengths(lengths, capacity))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece"))
    ranked = pieces.withColumn("nth", within).join(starts, ["length", "part"]).select(
        *[f.name for f in piece], (F.col("before") + F.col("nth") - 1).alias("rank"))
    return ranked.mapInArrow(_placed(places), T.StructType([*piece, long("sequence_id"), long("offset")])).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
