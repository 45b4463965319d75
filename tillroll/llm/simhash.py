"""SimHash near-duplicates, found with a Gray-order hierarchical index.

Each text gets a 64-bit fingerprint: a bit is set when more than half of its
shingle hashes set it.  Texts whose fingerprints differ in few bits are linked,
and links are followed to whole groups.

Finding the links over a large corpus takes two ideas:

* Fingerprints are cut into ``max_bits + 2`` blocks.  Two that differ in at most
  ``max_bits`` bits agree in two blocks at least, so comparing only fingerprints
  that agree in a pair of blocks loses nothing and spreads the work over many
  small buckets.
* Inside a bucket the fingerprints are sorted by Gray rank, which puts similar
  bit patterns side by side.  Neighbours form leaves, leaves form upper nodes,
  and a node holds the bits that all below it share.  A search adds up the
  differences on the way down and drops a node once they exceed the limit, so
  whole groups are ruled out by one comparison.

Equal fingerprints are merged before any comparison, so a text copied a million
times costs as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import map_texts, signed, stored, utf8
from tillroll.operators.components import connected_components

FAN_OUT = 16
#: Buckets up to this size are compared directly; larger ones build the index.
SMALL_BUCKET = 24


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of a UTF-8 text; 0 for a text without words.

    Letters A-Z are lower-cased, words are split at ASCII white space, and every
    run of ``shingle_words`` words counts as often as it occurs.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts, ends[shingle_words - 1 :] or ends[-1:])
    hashes = np.array([digest(joined[a:b], seed) for a, b in pairs], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs``; a null text has fingerprint 0."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [fingerprint(utf8(t), shingle_words, seed) for t in batch.column(1)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(signed(np.array(values, np.uint64)))], ["doc_id", "fp"]
        )

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_texts(rows, run, "doc_id bigint, fp bigint")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Tree over fingerprints in Gray order; nodes hold the bits shared below them."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        self.alive = np.ones(len(codes), bool)
        every_bit = np.uint64(0xFFFFFFFFFFFFFFFF)
        shared, levels = np.full(len(codes), every_bit), []
        bits = self.codes
        while True:
            levels.append((shared, bits))
            if len(bits) <= FAN_OUT:
                break
            cuts = np.arange(0, len(bits), FAN_OUT)
            low, high = np.bitwise_and.reduceat(bits, cuts), np.bitwise_or.reduceat(bits, cuts)
            shared, bits = np.bitwise_and.reduceat(shared, cuts) & ~(low ^ high), low
        self.levels = []
        for i, (shared, bits) in enumerate(levels):
            above = np.zeros(len(bits), np.uint64)
            if i + 1 < len(levels):
                above = np.repeat(levels[i + 1][0], FAN_OUT)[: len(bits)]
            self.levels.append((shared & ~above, bits))

    def take_near(self, code: np.uint64, max_bits: int) -> np.ndarray:
        """Positions not taken before whose code is near ``code``; takes them."""
        nodes, spent = np.arange(len(self.levels[-1][1])), 0
        for depth in range(len(self.levels) - 1, -1, -1):
            mask, bits = self.levels[depth]
            spent = spent + np.bitwise_count((bits[nodes] ^ code) & mask[nodes])
            keep = spent <= max_bits
            nodes, spent = nodes[keep], spent[keep]
            if depth:
                size = len(self.levels[depth - 1][1])
                nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                spent = np.repeat(spent, FAN_OUT)[nodes < size]
                nodes = nodes[nodes < size]
        nodes = nodes[self.alive[nodes]]
        self.alive[nodes] = False
        return nodes


def linked_pairs(codes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect ``codes`` (distinct) just as all near pairs would.

    Every code is reached once, from the first near one that was reached before
    it, so n codes give fewer than n links however dense the group is.
    """
    index, links = GrayIndex(codes), []
    for first in range(len(codes)):
        if not index.alive[first]:
            continue
        index.alive[first] = False
        queue = [first]
        while queue:
            at = queue.pop()
            for other in index.take_near(index.codes[at], max_bits):
                links.append((int(index.codes[at]), int(index.codes[other])))
                queue.append(int(other))
    return links


def _links_of_buckets(buckets: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """Links inside each run of equal ``buckets``, as rows of two codes."""
    found = [np.zeros((0, 2), np.uint64)]
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    sizes = np.diff(np.r_[starts, len(buckets)])
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    for step in range(1, SMALL_BUCKET):
        same = (buckets[step:] == buckets[:-step]) & small[step:]
        if not same.any():
            break
        left, right = codes[:-step][same], codes[step:][same]
        near = np.bitwise_count(left ^ right) <= max_bits
        found.append(np.stack([left[near], right[near]], axis=1))
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        pairs = linked_pairs(codes[start : start + size], max_bits)
        found.append(np.array(pairs, np.uint64).reshape(-1, 2))
    return np.concatenate(found)


def near_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """``(a, b)`` fingerprints that differ in at most ``max_bits`` bits, enough of
    them to connect every group; ``distinct`` has one column ``fp`` without repeats."""
    cuts = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(cuts, cuts[1:])]
    pair_masks = [int(signed(np.array([a | b], np.uint64))[0]) for a, b in combinations(masks, 2)]
    keys = F.array(
        *(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(pair_masks))
    )
    spread = distinct.select("fp", F.explode(keys).alias("bucket"))
    shared = spread.repartition("bucket").sortWithinPartitions("bucket")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in batches:
            codes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            buckets = np.r_[rest[0], batch.column(1).to_numpy(zero_copy_only=False)]
            codes = np.r_[rest[1], codes]
            if not len(buckets):
                continue
            cut = int(np.searchsorted(buckets, buckets[-1]))
            rest = (buckets[cut:], codes[cut:])
            if cut:
                yield emit(buckets[:cut], codes[:cut])
        if len(rest[0]):
            yield emit(*rest)

    def emit(buckets: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        links = _links_of_buckets(buckets, codes, max_bits)
        return pa.RecordBatch.from_arrays(
            [pa.array(signed(np.ascontiguousarray(links[:, i]))) for i in (0, 1)], ["a", "b"]
        )

    return shared.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, seed: int = 42
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of
    at most ``max_bits`` differing bits, the row's own id included.  Null and
    wordless texts have fingerprint zero and are linked like any other.  Repeated
    rows stay; rows with a null id get their group's smallest known id, or null.
    An empty table gives an empty result, and other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words, seed), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "nodes")
    # Fingerprints are linked, not ids, so that texts without an id hold a group together too.
    groups = connected_components(near_links(nodes.select("fp"), max_bits), "a", "b")
    named = nodes.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "id", F.coalesce("component", "fp").alias("group")
    )
    smallest = named.groupBy("group").agg(F.min("id").alias("component_id"))
    return prints.join(named.join(smallest, "group").select("fp", "component_id"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
