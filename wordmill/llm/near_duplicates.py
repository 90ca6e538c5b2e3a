"""Near-duplicate documents: MinHash signatures joined by a multi-index Hamming search.

Two documents are linked when their sets of word shingles overlap by at least a given Jaccard
similarity. Candidates come from signatures: ``INDEXED`` minimum-hash values of ``b`` = 16 bits,
split into chunks. By the pigeonhole principle two signatures within ``CHUNKS * 2 - 1``
differing values have a chunk with at most one difference, so each document is filed, per
chunk, under every way of leaving one value out; such a pair always meets under one key. At a
similarity of exactly 0.8 a pair stays unseen with a probability of 2 in a million. Every
candidate is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wordmill.llm.components import connected_components
from wordmill.llm.tables import materialise, read_table

HASHES = 128  # minimum-hash values of a document; one bit of each serves the distance filter
CHUNKS = 10  # chunks of the indexed values
CHUNK = 5  # values in a chunk, of which one may differ
INDEXED = CHUNKS * CHUNK
BLOCK = 512  # texts in a block, on average
BLOCK_SHINGLES = 2_000_000  # shingles in a block, on average; a longer text makes its block longer

_random = np.random.default_rng(20240611)
_MULTIPLY = _random.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _random.integers(0, 2**63, HASHES, dtype=np.uint64)
_SLOT = _random.integers(1, 2**63, INDEXED, dtype=np.uint64)
_BLOCK = 8192  # shingles hashed at once, which bounds the memory of a long document
_SLICE = 4096  # shingles of an incidence matrix held at once


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of a UTF-8 text.

    A-Z are lower-cased and words are separated by ASCII white space. A text with fewer words
    is one shingle; a text without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        joined = _mixed(joined * np.uint64(0x9E3779B97F4A7C15) + hashed[k : len(words) - width + 1 + k])
    return np.unique(joined)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """``HASHES`` minimum-hash values of a non-empty shingle set."""
    least = np.full(HASHES, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), _BLOCK):
        block = shingles[start : start + _BLOCK, None]
        np.minimum(least, ((block ^ _FLIP) * _MULTIPLY).min(axis=0), out=least)
    return _mixed(least)


def index_keys(signature: np.ndarray) -> np.ndarray:
    """Keys of a signature: for each chunk, its values with each one left out in turn."""
    values = (signature[:INDEXED] & np.uint64(0xFFFF)).reshape(CHUNKS, CHUNK)
    keys = np.empty((CHUNKS, CHUNK), np.uint64)
    for left_out in range(CHUNK):
        key = np.zeros(CHUNKS, np.uint64)
        for k in range(CHUNK):
            if k != left_out:
                key = (key << np.uint64(16)) | values[:, k]
        keys[:, left_out] = key
    return _mixed(keys.reshape(-1) ^ _SLOT)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bits, keys = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_hashes(text.as_py(), width)
                sizes.append(len(shingles))
                if len(shingles):
                    signature = min_hashes(shingles)
                    digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    bits.append(np.packbits((signature >> np.uint64(40)).astype(np.uint8) & 1).view(np.int64))
                    keys.append(index_keys(signature).view(np.int64))
                else:
                    digests.append(None)
                    bits.append(np.zeros(2, np.int64))
                    keys.append(np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([int(b[0]) for b in bits], pa.int64()), pa.array([int(b[1]) for b in bits], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                names=["id", "n_shingles", "digest", "bits0", "bits1", "keys"])

    return run


class _Sets(dict):
    """Shingle sets of texts; forgets all when they fill ``most`` bytes, so long texts are safe."""

    def __init__(self, width: int, most: int = 64_000_000):
        super().__init__()
        self.width, self.most, self.held = width, most, 0

    def __missing__(self, text: bytes) -> np.ndarray:
        found = shingle_hashes(text, self.width)
        self.held += len(text) + found.nbytes
        if self.held > self.most:
            self.clear()
            self.held = len(text) + found.nbytes
        self[text] = found
        return found


def _confirmed(width: int, percent: int):
    """Keeps the pairs whose full shingle sets overlap enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _Sets(width)
        for batch in batches:
            kept = []
            for a, b in zip(batch.column("text"), batch.column("other_text"), strict=True):
                left, right = sets[a.as_py()], sets[b.as_py()]
                both = len(np.intersect1d(left, right, assume_unique=True))
                kept.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["id", "other"]).filter(pa.array(kept, pa.bool_()))

    return run


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``(id, other)`` pairs that are similar enough on their full texts."""
    first = pairs.join(texts, "id")
    second = first.join(texts.toDF("other", "other_text"), "other").select("id", "text", "other", "other_text")
    schema = T.StructType([pairs.schema["id"], pairs.schema["other"]])
    return second.mapInArrow(_confirmed(width, percent), schema)


def _distance(a: str, b: str) -> F.Column:
    return sum((F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in ("bits0", "bits1")), F.lit(0))


def _largest_distance(percent: int) -> int:
    """Differing one-bit values of a pair at the threshold: the mean and six deviations."""
    p = (1 - percent / 100) / 2
    return int(HASHES * p + 6 * (HASHES * p * (1 - p)) ** 0.5)


def _divided(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """``(key, pivot, id, root)`` of the members of buckets that hold several components."""
    own = Window.partitionBy("key")
    rooted = buckets.select("key", F.col("pivot.id").alias("pivot"), F.col("me.id").alias("node")).join(labels, "node", "left")
    return (rooted.select("key", "pivot", F.col("node").alias("id"), F.coalesce("component", "node").alias("root"))
            .withColumn("low", F.min("root").over(own)).withColumn("high", F.max("root").over(own))
            .where("low <> high").select("key", "pivot", "id", "root").distinct())


def _listed(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(text.as_py(), width).view(np.int64) for text in batch.column("text")]
            yield batch.drop_columns(["text"]).append_column("shingles", pa.array(found, pa.list_(pa.int64())))

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of different sets, as products of slices of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(shared.sum()), _SLICE):
        low, high = np.searchsorted(column, [start, start + _SLICE])
        held = np.zeros((len(sets), _SLICE), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        both += (held @ held.T).astype(np.int64)
    return both


def spanning_links(alike: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what a symmetric matrix connects: fewer than it has rows."""
    waiting, links = np.ones(len(alike), bool), []
    for start in range(len(alike)):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            one = reached.pop()
            found = np.flatnonzero(alike[one] & waiting).tolist()
            waiting[found] = False
            links += [(one, other) for other in found]
            reached += found
    return links


def _compared(percent: int, schema: pa.Schema):
    """Compares all sets of two blocks with each other."""

    def run(members: pa.Table) -> pa.Table:
        sets = [one.values.to_numpy() for one in members.column("shingles")]
        sizes, both = np.array([len(one) for one in sets]), overlaps(sets)
        links = spanning_links(100 * both >= percent * (sizes[:, None] + sizes - both))
        ids = members.column("id")
        return pa.table([ids.take(pa.array([link[side] for link in links], pa.int64())) for side in (0, 1)], schema=schema)

    return run


def _links_between_components(divided: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``(id, other)`` links that connect all similar members of divided buckets.

    Members that share buckets are laid in blocks of bounded size; a component that fills a block
    has blocks of its own. Two blocks are compared when some bucket holds members of both, unless
    both belong to one component. So a group of thousands of edited copies costs a few hundred
    comparisons of blocks, and never a row for each pair of its members.
    """
    near = divided.groupBy("key").agg(F.min("pivot").alias("pivot"))
    for _ in range(2):  # neighbours agree on a common pivot, so that few blocks share a bucket
        homes = divided.select("key", "id", "root").join(near, "key").groupBy("id", "root").agg(F.min("pivot").alias("pivot"))
        near = divided.select("key", "id").join(homes, "id").groupBy("key").agg(F.min("pivot").alias("pivot"))
    schema = T.StructType([*homes.schema, T.StructField("shingles", T.ArrayType(T.LongType()))])
    sets = materialise(homes.join(texts, "id").select(*homes.columns, "text").mapInArrow(_listed(width), schema), "sets")

    filling = sets.groupBy("root").agg(F.count("*").alias("n")).where(F.col("n") >= BLOCK).select("root", F.col("root").alias("whole"))
    grouped = sets.join(filling, "root", "left").withColumn("home", F.coalesce("whole", "pivot"))
    is_whole = F.col("whole").isNotNull().alias("is_whole")
    parts = grouped.groupBy("home", is_whole).agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.size("shingles")) / BLOCK_SHINGLES)).alias("parts"))
    placed = materialise(
        grouped.withColumn("is_whole", is_whole).join(parts, ["home", "is_whole"])
        .select("id", "whole", F.xxhash64("home", "is_whole", F.pmod(F.xxhash64("id"), "parts")).alias("block"), "shingles"), "blocks")

    held = divided.select("key", "id").join(placed.select("id", "block", "whole"), "id").select("key", "block", "whole").distinct()
    a, b = held.alias("a"), held.alias("b")
    apart = F.coalesce(F.col("a.whole") != F.col("b.whole"), F.lit(True))
    tiles = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.block") <= F.col("b.block")) & apart).select(
        F.col("a.block").alias("first"), F.col("b.block").alias("second")).distinct()
    sides = tiles.withColumn("block", F.explode(F.array_distinct(F.array("first", "second"))))
    links = T.StructType([T.StructField(name, placed.schema["id"].dataType) for name in ("id", "other")])
    return (sides.join(placed.select("id", "block", "shingles"), "block").groupBy("first", "second")
            .applyInArrow(_compared(percent, to_arrow_schema(links)), links))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``min_percent`` or more.

    Returns one row per input row: ``id_col``, ``n_shingles`` (size of the shingle set),
    ``component_id`` (the smallest id reachable over links, the row's own included) and ``kept``
    (whether the row's id is that id). Null, empty and blank texts have no shingles and are
    linked with nothing. A row without an id is linked with nothing, has a null ``component_id``
    and is kept. Rows that repeat an id are linked by each of their texts. Other columns are
    ignored. ``min_percent`` must be 80 or more, for which the index is laid out.

    Equal shingle sets are collapsed first, so a text copied into a third of the table is one
    entry of the index. In each index bucket every member is compared with the smallest one;
    members of buckets that this leaves in several components are compared in blocks, on their full sets.
    """
    if min_percent < 80:
        raise ValueError("the index finds all pairs only at a similarity of 80 percent or more")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("n_shingles", T.LongType()),
                           T.StructField("digest", T.BinaryType()), T.StructField("bits0", T.LongType()),
                           T.StructField("bits1", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType()))])
    sketches = materialise(source.mapInArrow(_sketches(shingle_words), schema), "sketches")

    named = sketches.where("id is not null and digest is not null")
    owners = materialise(named.groupBy("digest").agg(F.min("id").alias("id")), "owners")
    classes = (named.select("id", "digest", "bits0", "bits1", "keys").join(owners, ["id", "digest"])
               .dropDuplicates(["id", "digest"]))

    # A class is known by the smallest id of its rows; one id may own several classes if it repeats.
    bucket = Window.partitionBy("key")
    filed = (classes.select("id", "bits0", "bits1", F.explode("keys").alias("key"))
             .select("id", "key", F.struct("id", "bits0", "bits1").alias("me"))
             .withColumn("pivot", F.min("me").over(bucket)).withColumn("size", F.count("*").over(bucket))
             .where("size > 1").select("key", "me", "pivot"))
    buckets = materialise(filed, "buckets")

    near = _largest_distance(min_percent)
    texts = source.join(owners.select("id").distinct(), "id")
    stars = (buckets.where("me.id <> pivot.id").where(_distance("me", "pivot") <= near)
             .select(F.col("me.id").alias("id"), F.col("pivot.id").alias("other")).distinct())
    labels = connected_components(materialise(_confirm(stars, texts, shingle_words, min_percent), "near-links"))

    divided = materialise(_divided(buckets, labels), "divided")
    more = materialise(_links_between_components(divided, texts, shingle_words, min_percent), "near-links")
    if not more.isEmpty():
        labels = connected_components(labels.union(more))

    groups = (owners.withColumnRenamed("id", "owner")
              .join(labels.toDF("owner", "component"), "owner", "left")
              .select("digest", F.coalesce("component", "owner").alias("component")))
    return (sketches.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("digest")).alias("digest"))
            .join(groups, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def duplicate_bigram_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles at a similarity of 0.8."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=2)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group, by five-word shingles, with all its columns.

    Rows without an id or without text are kept; of rows that repeat a kept id one stays.
    """
    groups = materialise(near_duplicate_groups(docs, id_col, text_col), "groups").where(F.col(id_col).isNotNull())
    gone = groups.where("not kept").select(id_col).distinct()
    repeated = groups.where("kept").groupBy(id_col).count().where("count > 1").select(id_col)
    if repeated.isEmpty():
        return docs.join(gone, id_col, "left_anti").select(docs.columns)
    single = docs.join(gone.union(repeated), id_col, "left_anti").select(docs.columns)
    return single.union(docs.join(repeated, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col]))
