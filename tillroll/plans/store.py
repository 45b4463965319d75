"""Versioned publication of tables on plain files, without deleting anything.

Plain Parquet (or CSV, JSON) has no multi-table transaction, so a change is
published as:

1. each table's new rows (or its full next content) written to a brand-new
   folder ``<root>/<table>/commit=<id>.<attempt>`` that no reader uses and no
   earlier run can have made (``errorifexists``);
2. one small commit record per table appended to ``<root>/_commits`` *last*.

Readers list only committed folders: a table's content is its segments from
its latest ``replace`` commit onwards.  A run that stops before step 2 leaves
the previous version current (its half-written folder is simply never
listed) and can be run again; a commit id that is already recorded is
skipped, which makes replays (for example of a streaming micro-batch)
idempotent.  Commit records also keep the highest id ever issued per table,
so ids of purged rows are never handed out again.  Nothing is ever removed:
older versions stay readable.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import ALL_TABLES, STORED_TABLES
from tillroll.sources.tables import Tables, table_path

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("max_id", T.LongType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("format", T.StringType()),
        T.StructField("schema_json", T.StringType()),
    ]
)

#: Results of order intake, kept beside the stored tables.
INTAKE_RESULTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("total_amount", T.DecimalType(22, 2)),
        T.StructField("line_count", T.IntegerType()),
    ]
)

def _wider(schema: T.StructType, column: str, digits: int) -> T.StructType:
    kind = T.DecimalType(digits, 2)
    return T.StructType([T.StructField(f.name, kind if f.name == column else f.dataType) for f in schema])


#: The store keeps amounts exactly, however large a priced line or an order's sum is.
_KNOWN = {
    **ALL_TABLES,
    "order_items": _wider(ALL_TABLES["order_items"], "line_amount", 21),
    "shop_orders": _wider(ALL_TABLES["shop_orders"], "total_amount", 22),
    "intake_results": INTAKE_RESULTS,
    "order_rejects": INTAKE_RESULTS,
}

#: Tables whose first column is an id handed out by the library; their largest
#: committed id is recorded so that ids are never reused.
ID_TABLES = ("customers", "shop_orders", "order_items", "preferences")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def write_counted(df: DataFrame, write: Callable[[DataFrame], None], **figures: Column) -> dict:
    """Call ``write`` on ``df`` and return the row count ``n`` and other ``figures`` of the
    rows written, collected while they pass instead of by reading them back."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("n"), *(c.alias(name) for name, c in figures.items())))
    return seen.get


class TableStore:
    """Folder of versioned tables under ``root`` (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_cache: list | None = None

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def log(self) -> list:
        if self._log_cache is None:
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path).collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._log_cache = sorted(rows, key=lambda r: (r.seq, r.table_name))
        return self._log_cache

    def _append_records(self, records: list[tuple]) -> None:
        self.spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.commits_path)
        self._log_cache = None

    def is_committed(self, commit_id: str) -> bool:
        return any(r.commit_id == commit_id for r in self.log())

    def _current(self, table: str) -> list:
        rows = [r for r in self.log() if r.table_name == table]
        start = 0
        for i, r in enumerate(rows):
            if r.mode == "replace":
                start = i
        return rows[start:]

    def paths(self, table: str) -> list[str]:
        return [r.path for r in self._current(table)]

    def high_water(self, table: str) -> int:
        """Largest id ever committed for ``table`` (0 when none)."""
        ids = [r.max_id for r in self.log() if r.table_name == table and r.max_id is not None]
        return max(ids, default=0)

    def version(self) -> int:
        return max((r.seq for r in self.log()), default=0)

    def read(
        self,
        table: str,
        options: dict[str, str] | None = None,
        schema: T.StructType | None = None,
    ) -> DataFrame:
        """The table's current content (empty, with its schema, before any commit)."""
        current = self._current(table)
        schema = schema or _KNOWN.get(table)
        if schema is None and current and current[-1].schema_json:
            schema = T.StructType.fromJson(json.loads(current[-1].schema_json))
        if not current:
            if schema is None:
                raise KeyError(f"table {table} has no committed version")
            return self.spark.createDataFrame([], schema)
        fmt = current[-1].format or "parquet"
        reader = self.spark.read.schema(schema).options(**(options or {}))
        return reader.format(fmt).load([r.path for r in current])

    def tables(self) -> Tables:
        frames = {name: self.read(name) for name in STORED_TABLES}
        return Tables(self.spark, None, "parquet", frames)

    def register(
        self, commit_id: str, entries: dict[str, tuple[str, str, str, T.StructType, int, int | None]]
    ) -> bool:
        """Publish folders already written in this run: {table: (path, mode, format,
        schema, row_count, max_id)}.  Returns False when ``commit_id`` is recorded."""
        if self.is_committed(commit_id):
            return False
        seq = self.version() + 1
        self._append_records(
            [
                (commit_id, seq, table, path, mode, n, max_key, _now(), fmt, schema.json())
                for table, (path, mode, fmt, schema, n, max_key) in entries.items()
            ]
        )
        return True

    def commit(
        self,
        commit_id: str,
        changes: dict[str, tuple[DataFrame, str]],
        fmt: str = "parquet",
        options: dict[str, str] | None = None,
    ) -> dict[str, int] | None:
        """Publish ``changes`` ({table: (frame, 'append' | 'replace')}) together.

        Returns the row count written per table, or None when ``commit_id`` was
        already published (nothing is written again).
        """
        if self.is_committed(commit_id):
            return None
        seq = self.version() + 1
        attempt = uuid.uuid4().hex[:12]
        records = []
        counts: dict[str, int] = {}
        for table, (frame, mode) in changes.items():
            if mode not in ("append", "replace"):
                raise ValueError(mode)
            path = f"{self.root}/{table}/commit={commit_id}.{attempt}"
            schema = _KNOWN.get(table, frame.schema)
            out = frame.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
            ids = {"max_key": F.max(schema.fields[0].name)} if table in ID_TABLES else {}
            written = write_counted(
                out,
                lambda df: df.write.mode("errorifexists").options(**(options or {})).format(fmt).save(path),
                **ids,
            )
            n, max_key = written["n"], written.get("max_key")
            counts[table] = n
            records.append(
                (commit_id, seq, table, path, mode, n, max_key, _now(), fmt, schema.json())
            )
        self._append_records(records)
        return counts


def compact(store: TableStore, table: str, files: int | None = None) -> dict[str, int] | None:
    """Rewrite a table's current segments as one ``replace`` version.

    Appends (stream batches, intake commits) add one folder each; compaction
    folds them into a single new folder of ``files`` parts (Spark's choice when
    None).  Readers switch to it atomically and the old folders stay readable.
    """
    current = store._current(table)
    if len(current) <= 1:
        return None
    frame = store.read(table)
    if files:
        frame = frame.repartition(files)
    last = current[-1]
    return store.commit(f"compact-{last.commit_id}", {table: (frame, "replace")},
                        fmt=last.format or "parquet")


def adopt_tables(store: TableStore, root: str, commit_id: str = "base") -> None:
    """Record the stored tables under ``root`` as the store's first version, without copying.

    The largest id of each id table is read once (one column) and recorded, so
    later removals of the newest rows cannot lead to ids being handed out again.
    """
    if store.log():
        return
    records = []
    for name, schema in STORED_TABLES.items():
        path = table_path(root, name)
        max_key = None
        if name in ID_TABLES:
            key = schema.fields[0].name
            max_key = (
                store.spark.read.schema(schema).parquet(path).agg(F.max(key)).first()[0]
            )
        records.append(
            (commit_id, 1, name, path, "replace", None, max_key, _now(), "parquet",
             schema.json())
        )
    store._append_records(records)


def publish_tables(t: Tables, root: str, commit_id: str | None = None) -> DataFrame:
    """Write the seven stored tables as one new version under ``root``.

    Each call publishes, unless ``commit_id`` names a version that is already there.
    """
    store = TableStore(t.spark, root)
    counts = store.commit(commit_id or version_stamp(), {name: (t[name], "replace") for name in STORED_TABLES})
    if counts is None:
        counts = {name: store.read(name).count() for name in STORED_TABLES}
    rows = [(name, int(counts[name])) for name in STORED_TABLES]
    return t.spark.createDataFrame(rows, "table_name string, row_count bigint")


def version_stamp() -> str:
    """A sortable, unique name for one run's version."""
    return _now().strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def new_run_folder(base: str, name: str) -> str:
    """A fresh, uniquely named folder path under ``base`` for one run's output."""
    return os.path.join(base, f"{name}-{version_stamp()}")
