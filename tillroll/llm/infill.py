"""Fill-in-the-middle texts: a passage moves behind what follows it.

A text is a run of units (lines, unless told otherwise).  One match of the repeated
unit over the whole text keeps the end of every repetition, which gives the number
of units and the places of both cuts at once.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.common import map_texts

#: A line with its end, or the rest of a text that doesn't end with one.
LINE = r"[^\n]*\n|[^\n]+"
#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def draws(key: Column, seed: int) -> Column:
    """Four numbers below 2^32 that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)))


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    psm, spm = (F.concat(*(F.get(parts, F.lit(i)) for i in order)) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle(
    docs: DataFrame, unit: str = LINE, seed: int = 7, changed_percent: int = 100, suffix_first_percent: int = 50
) -> DataFrame:
    """``row`` (the columns of ``docs`` but ``text``) with ``n`` (units of the text), ``form``,
    ``prefix_chars``, ``middle_chars`` (code points) and ``output`` (the new text).

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``, which leaves the text as it is: for ``100 - changed_percent`` of the texts,
    for empty ones and for those that hold a marker already; their lengths are null.
    The choice and both cuts follow from ``doc_id`` and ``seed``, so repeated rows get
    equal results; a null id counts as an empty one and a null text as empty.  Every
    text must be a run of ``unit``.  An empty table gives an empty result.
    """
    names = [c for c in docs.columns if c != "text"]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        draws(F.col("doc_id"), seed).alias("draws"),
    )
    fields = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    schema = StructType([rows.schema["row"], *StructType.fromDDL(fields).fields])
    # Possessive: a unit once matched is never tried again.
    units = regex.compile(f"({unit})*+")

    def cut(text: str, numbers: list[int]) -> tuple:
        ends = [0, *units.fullmatch(text).ends(1)]
        n = len(ends) - 1
        if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or numbers[2] % 100 >= changed_percent:
            return n, "plain", None, None, text
        a, b = sorted(ends[number % (n + 1)] for number in numbers[:2])
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if numbers[3] % 100 < suffix_first_percent:
            return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = list(map(cut, batch.column(1).to_pylist(), batch.column(2).to_pylist()))
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        columns = [pa.array(list(values), kind) for values, kind in zip(zip(*made), kinds)]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.names)

    return map_texts(rows, run, schema)
