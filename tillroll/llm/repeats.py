"""Removal of text that repeats anywhere in a corpus, by prefix-free parsing.

A suffix array of the whole corpus would put equal passages side by side, but it
is far too large to sort.  Prefix-free parsing gets there from two small parts:

* Parse.  A rolling hash over eight bytes triggers phrase ends, so equal text is
  cut alike wherever it stands.  A suffix is the rest of its phrase (a suffix in
  the dictionary) followed by the phrases after it (a suffix of the parse).
* Order.  Suffixes are needed in corpus order only down to ``min_bytes``: two
  are repeats of each other exactly if they share a class at that depth.  So
  classes get names (fingerprints) instead of ranks, and a name covers a whole
  run of suffixes that end in the same phrase.

A run of ``width`` neighbouring suffixes has a *core*, the bytes that all its
windows contain, and a *span*, the bytes that any of them touches.  A core that
occurs once rules the run out; a core whose spans are all equal repeats as a
whole.  Only runs at the edge of a repeat are neither; they are cut into shorter
runs, at last into single windows.  All comparisons are counts per name, which
Spark adds up before it shuffles, so a passage shared by every document is no
heavier than others.  Names have 64 bits each for core and span.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tillroll.llm.common import map_texts, signed, stored, utf8

TRIGGER_BYTES = 8
#: Most rows of the table that tells texts without repeats.
KEY_SLOTS = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def run_widths(min_bytes: int) -> list[int]:
    """Lengths of the runs of suffixes, from the longest to single ones."""
    if min_bytes < 24:
        raise ValueError("repeats shorter than 24 bytes can't be looked for")
    width = min(128, 1 << ((min_bytes // 3).bit_length() - 1))
    # As many runs fit before a phrase end either way; wider ones leave fewer single windows.
    reach = min_bytes - TRIGGER_BYTES + 1
    width = min(128, reach // (reach // width))
    return [width, width // 8, 1] if width > 8 else [width, 1]


def phrase_ends(text: bytes, mean_bytes: int) -> np.ndarray:
    """Places where the eight bytes that follow trigger a phrase end."""
    if len(text) < TRIGGER_BYTES:
        return np.zeros(0, np.int64)
    count = len(text) - TRIGGER_BYTES + 1
    words = np.ndarray((count,), "<u8", buffer=text, strides=(1,))
    shift = np.uint64(64 - (mean_bytes.bit_length() - 1))
    return np.flatnonzero((words * _MIX) >> shift == 0)


def first_runs(text: bytes, min_bytes: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of suffixes, laid out backwards from each phrase end, as packed places;
    and the starts of windows that no phrase end is near enough for."""
    last = len(text) - min_bytes
    if last < 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = phrase_ends(text, width // 2)
    before = np.r_[-1, ends[:-1]]
    runs, reach = [], (min_bytes - TRIGGER_BYTES + 1) // width
    for i in range(reach):
        at = ends - i * width - width + 1
        low, high = np.maximum(at, before + 1), np.minimum(at + width - 1, last)
        keep = low <= high
        runs.append(pack(at[keep], low[keep], high[keep], width))
    gaps_from = np.r_[before + 1, ends[-1] + 1 if len(ends) else 0]
    gaps_to = np.minimum(np.r_[ends - reach * width, last], last)
    single = [np.arange(a, b + 1) for a, b in zip(gaps_from, gaps_to) if a <= b]
    return np.concatenate(runs), np.concatenate([np.zeros(0, np.int64), *single])


def pack(at: np.ndarray, low: np.ndarray, high: np.ndarray, width: int) -> np.ndarray:
    """A run in one number: where it is laid out, and its first and last window."""
    return ((at + width) << 16) | ((low - at) << 8) | (high - at)


def unpack(places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at = (places >> 16) - width
    return at, at + ((places >> 8) & 255), at + (places & 255)


def shorter_runs(places: np.ndarray, width: int, shorter: int) -> np.ndarray:
    at, low, high = (x[:, None] for x in unpack(places, width))
    part = at + np.arange(0, width, shorter)
    low, high = np.maximum(part, low), np.minimum(part + shorter - 1, high)
    keep = low <= high
    return pack(part[keep], low[keep], high[keep], shorter)


def names(text: bytes, places: np.ndarray, width: int, min_bytes: int) -> tuple[list, list]:
    """Fingerprints of each run's core and span."""
    digest = xxhash.xxh3_64_intdigest
    at, low, high = (x.tolist() for x in unpack(places, width))
    cores = [digest(text[a + width - 1 : a + min_bytes], width) for a in at]
    return cores, [digest(text[a : b + min_bytes]) for a, b in zip(low, high)]


def _run_table(texts: DataFrame, min_bytes: int, width: int, longer: int | None) -> DataFrame:
    """``(core, span, key, width, place)`` of the runs of ``texts``: first ones, or those
    that the open longer runs in column ``open`` are cut into."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out: list[list] = [[], [], [], [], []]
        for i in range(batch.num_rows):
            text = utf8(batch.column(1)[i])
            if longer is None:
                places, alone = first_runs(text, min_bytes, width)
                groups = [(width, places), (1, pack(alone, alone, alone, 1))]
            else:
                open_runs = np.array(batch.column(2)[i].as_py(), np.int64)
                groups = [(width, shorter_runs(open_runs, longer, width))]
            for size, places in groups:
                if len(places):
                    cores, spans = names(text, places, size, min_bytes)
                    out[0] += cores
                    out[1] += spans
                    out[2] += [batch.column(0)[i].as_py()] * len(places)
                    out[3] += [size] * len(places)
                    out[4].append(places)
        place = np.concatenate([np.zeros(0, np.int64), *out[4]])
        return pa.RecordBatch.from_arrays(
            [
                pa.array(signed(np.array(out[0], np.uint64))),
                pa.array(signed(np.array(out[1], np.uint64))),
                pa.array(out[2], pa.int64()),
                pa.array(np.array(out[3], np.int16)),
                pa.array(place),
            ],
            ["core", "span", "key", "width", "place"],
        )

    return map_texts(
        texts, run, "core bigint, span bigint, key bigint, width smallint, place bigint"
    )


def _repeated_runs(runs: DataFrame) -> DataFrame:
    """Per text key: ``repeated``, ranges of windows that repeat, each packed as its first
    start and its length; and ``open``, runs that may repeat in part."""
    seen = runs.groupBy("core").agg(
        F.count(F.lit(1)).alias("times"), F.min("span").alias("low"), F.max("span").alias("high")
    )
    # The join has a key of its own: the counts are dealt anew, which leaves Spark free to
    # split the runs of a passage that very many documents share.
    name = F.col("core").bitwiseXOR(F.lit(1)).alias("name")
    again = seen.where("times > 1").select(name, (F.col("low") == F.col("high")).alias("same"))
    first = F.expr("(place >> 16) - width + ((place >> 8) & 255)")
    length = F.expr("(place & 255) - ((place >> 8) & 255)")
    return (
        runs.select("key", "width", "place", name)
        .join(again, "name")
        .groupBy("key")
        .agg(
            F.collect_set(F.when(F.col("same"), first * 256 + length)).alias("repeated"),
            F.collect_set(F.when(~F.col("same"), F.col("place"))).alias("open"),
        )
    )


def covered(windows: np.ndarray, min_bytes: int) -> list[tuple[int, int]]:
    """Separate byte ranges, in order, that packed ranges of windows cover."""
    if not len(windows):
        return []
    windows = np.sort(windows)
    low, high = windows >> 8, (windows >> 8) + (windows & 255) + min_bytes
    high = np.maximum.accumulate(high)
    new = np.flatnonzero(low[1:] > high[:-1]) + 1
    return list(zip(low[np.r_[0, new]].tolist(), high[np.r_[new - 1, -1]].tolist()))


def _cut(state: DataFrame, min_bytes: int, as_text: bool) -> DataFrame:
    def rest(part: bytes) -> bytes:
        return part.decode("utf-8", "ignore").encode() if as_text else part

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, sizes, removed, spans = [], [], [], []
        for i in range(batch.num_rows):
            text = utf8(batch.column(1)[i])
            ranges = covered(batch.column(2)[i].values.to_numpy(zero_copy_only=False), min_bytes)
            edges = [0, *(x for pair in ranges for x in pair), len(text)]
            kept.append(b"".join(rest(text[a:b]) for a, b in zip(edges[::2], edges[1::2])))
            sizes.append(len(text))
            removed.append(sum(b - a for a, b in ranges))
            spans.append(len(ranges))
        columns = [
            pa.array(kept, pa.binary()).cast(pa.string() if as_text else pa.binary()),
            *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)),
        ]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *columns], ["row", "kept", "n_bytes", "n_removed", "n_spans"]
        )

    schema = StructType([state.schema["row"], StructField("kept", StringType() if as_text else BinaryType())])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, LongType())
    return map_texts(state.select("row", "text", "repeated"), run, schema)


def without_repeats(docs: DataFrame, min_bytes: int = 400, as_text: bool = False) -> DataFrame:
    """Every document of ``docs`` without the bytes that a repeated string covers.

    A byte goes if it lies in a string of ``min_bytes`` UTF-8 bytes that also
    starts anywhere else in the table, in the same document or another, overlaps
    included.  Strings are judged on the input and never cross documents.

    Returns per row ``row`` (a struct of the other input columns), ``kept`` (the
    remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed ranges).
    With ``as_text``, ``kept`` is a string, and a character that a cut halves goes whole.
    A null text counts as empty.  Repeated rows are documents of their own, hence
    repeats of each other.  An empty table gives an empty result.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("key", F.xxhash64("text"))
    widths = run_widths(min_bytes)
    runs = stored(_run_table(rows.select("key", "text"), min_bytes, widths[0], None), "runs")
    marks = stored(_repeated_runs(runs), "marks")
    none = F.array().cast("array<bigint>")
    # Most texts have no repeats and need no marks.  A table of key slots, of bounded
    # size, tells which those are where they are read, so that they are never shuffled.
    slot = F.pmod("key", F.lit(KEY_SLOTS)).alias("slot")
    taken = F.broadcast(marks.select(slot).distinct().withColumn("taken", F.lit(True)))
    rows = rows.select("*", slot).join(taken, "slot", "left").drop("slot")
    unmarked = rows.where("taken is null").select("row", "text", none.alias("repeated"))
    state = rows.where("taken").join(marks, "key", "left").select(
        "row", "text", "key",
        F.coalesce("repeated", none).alias("repeated"), F.coalesce("open", none).alias("open"),
    )
    state = stored(state, "marked")
    settled = state.where(F.size("open") == 0).select("row", "text", "repeated")
    unsettled = state.where(F.size("open") > 0)
    for longer, width in zip(widths, widths[1:]):
        runs = _run_table(unsettled.select("key", "text", "open"), min_bytes, width, longer)
        marks = _repeated_runs(runs).select("key", F.col("repeated").alias("more"), F.col("open").alias("left"))
        unsettled = unsettled.join(marks, "key", "left").select(
            "row", "text", "key",
            F.concat("repeated", F.coalesce("more", none)).alias("repeated"),
            F.coalesce("left", none).alias("open"),
        )
        if width > 1:
            unsettled = stored(unsettled, "marked")
    settled = settled.unionByName(unsettled.select("row", "text", "repeated"))
    return _cut(unmarked.unionByName(settled), min_bytes, as_text)
