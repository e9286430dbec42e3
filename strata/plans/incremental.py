"""Incremental bronze loads: apply each landed file as a keyed merge.

A load reads the landing, skips files its table's commit log already holds,
and applies the rest in arrival order (landing time, then file name) as one
replayed merge (:func:`strata.operators.merge.replay`), committed as one
snapshot.  Because the log records exactly which files a snapshot applied, a
restarted load resumes at the first unapplied file and never applies a file
twice.  When a file holds two rows for one stored key the files before it
are committed, the failing file is not, and :class:`BatchConflict` is raised.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import ORD, BatchConflict, audit_changes, replay, upsert
from strata.plans import specs
from strata.plans.specs import Entity
from strata.sources.landing import FILE, LANDED, declared
from strata.sources.lookups import broadcast_if_small
from strata.sources.snapshots import SnapshotTable

ORDER = ["_landed_at", "_file"]


@dataclass(frozen=True)
class IncrementalSpec:
    """How one entity's bronze table is kept current."""

    entity: Entity
    table: str
    file_as: str
    time_as: str
    mode: str = "upsert"                 # or "insert_only"
    audit_first: tuple[str, ...] = field(default=("file", "time"))

    @property
    def key(self) -> list[str]:
        return list(self.entity.key)

    @property
    def columns(self) -> list[str]:
        audit = {"file": self.file_as, "time": self.time_as}
        return self.entity.columns + [audit[a] for a in self.audit_first]


# Upsert brands on brand_code; the table keeps the landing's audit names.
BRANDS = IncrementalSpec(specs.BRANDS, "brz_brands", "_source_file", "ingested_at")
# Upsert products on product_id; source audit columns map onto file_name / ingest_timestamp.
PRODUCTS = IncrementalSpec(specs.PRODUCTS, "brz_products", "file_name", "ingest_timestamp")
# Upsert customers on customer_id with the same audit mapping.
CUSTOMERS = IncrementalSpec(specs.CUSTOMERS, "brz_customers", "file_name", "ingest_timestamp")
# Insert calendar rows whose raw date text is not stored yet.
CALENDAR = IncrementalSpec(specs.CALENDAR, "brz_calendar", "_source_file", "_ingested_at",
                           mode="insert_only")


def batch_rows(spec: IncrementalSpec, landing: DataFrame, at: Column | None = None) -> DataFrame:
    """Landing rows shaped as table rows, plus the batch ordering columns."""
    stamp = F.current_timestamp() if at is None else at
    audit = {"file": F.col(FILE).alias(spec.file_as), "time": stamp.alias(spec.time_as)}
    return landing.select(*declared(landing, spec.entity.schema),
                          *[audit[a] for a in spec.audit_first],
                          F.col(LANDED).alias("_landed_at"), F.col(FILE).alias("_file"))


@dataclass
class LoadReport:
    """What one run of a load did."""

    files_applied: int
    version: int | None
    conflict: dict | None = None


class IncrementalLoad:
    """Keeps a snapshot table current from a landing, file by file."""

    def __init__(self, spark: SparkSession, spec: IncrementalSpec, name: str, location: str):
        self.spark = spark
        self.spec = spec
        self.store = SnapshotTable(spark, name, location)

    def pending(self, landing: DataFrame) -> DataFrame:
        """Landing rows of files the table has not applied yet."""
        applied = self.store.applied_sources()
        return landing.join(broadcast_if_small(applied), [FILE, LANDED], "left_anti")

    def run(self, landing: DataFrame, at: Column | None = None) -> LoadReport:
        """Apply every pending file in arrival order; returns what was applied."""
        pending = self.pending(landing)
        files = [(r[FILE], r[LANDED]) for r in
                 pending.select(FILE, LANDED).distinct().orderBy(LANDED, FILE).collect()]
        if not files:
            head = self.store.head()
            return LoadReport(0, None if head is None else head.version)
        table = self.store.read() if self.store.exists() else None
        # The pending file list is already in hand (one entry per landed file),
        # so batches are numbered from it rather than by a global sort.
        ordinals = self.spark.createDataFrame(
            [(f, t, i + 1) for i, (f, t) in enumerate(files)],
            f"_file string, _landed_at timestamp_ntz, {ORD} int")
        rows = batch_rows(self.spec, pending, at).join(broadcast_if_small(ordinals), ORDER)
        result = replay(table, rows.drop(*ORDER), self.spec.key, order=[ORD],
                        columns=self.spec.columns, mode=self.spec.mode)
        version = None
        if result.applied:
            version = self.store.commit(result.table, sources=files[:result.applied])
        if result.conflict is not None:
            failed = files[result.applied]
            raise BatchConflict(
                f"{failed[0]} holds two rows for one stored {'/'.join(self.spec.key)}; "
                "files before it are applied", {"_file": failed[0], "_landed_at": failed[1]})
        return LoadReport(result.applied, version)

    def table(self) -> DataFrame:
        return self.store.read().select(*self.spec.columns)


def change_audit(spec: IncrementalSpec, landing: DataFrame, attributes: list[str],
                 at: Column | None = None) -> DataFrame:
    """Label each row after the last landed file as inserted, updated or untouched.

    ``before`` is the table once every file but the last is applied; ``after``
    applies the last file on top of it.  Both are replayed in one plan each,
    without touching any stored table.
    """
    key = spec.key[0]
    rows = batch_rows(spec, landing, at)
    last = rows.select(*ORDER).distinct().orderBy(F.col("_landed_at").desc(),
                                                  F.col("_file").desc()).limit(1)
    last_batch = rows.join(broadcast_if_small(last), ORDER, "left_semi")
    earlier = rows.join(broadcast_if_small(last), ORDER, "left_anti")
    replayed = replay(None, earlier, spec.key, order=ORDER, columns=spec.columns, mode=spec.mode)
    if replayed.conflict is not None:
        raise BatchConflict(f"{replayed.conflict['_file']} conflicts", replayed.conflict)
    before = replayed.table
    after = upsert(before, last_batch.select(*spec.columns), spec.key)
    audited = audit_changes(before, after, last_batch, key, spec.file_as)
    return audited.select(key, *attributes, "change", "before_source_file",
                          F.col(spec.file_as).alias("after_source_file"))
