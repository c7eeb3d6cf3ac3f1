"""The load as four stages over written layers: ingest, conform, publish, audit.

Each stage reads what the previous stage wrote, so lineage is cut at every
layer: a lost executor only recomputes the current stage, and a stopped run
restarts from the last complete layer.  Every write replaces its target as a
whole (or, for the raw layer, only the partitions of the files it loads), so
running a stage twice leaves the same output.
"""

from __future__ import annotations

import getpass
import socket
from dataclasses import dataclass, field
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.config import DEFAULT_RULES, RosterRules
from rosterflow.operators import audit, conform, dedup, gold, ingest
from rosterflow.operators.scope import network_scope
from rosterflow.session import prepare
from rosterflow.sources import layers as io
from rosterflow.sources.layers import FileSystem, LayerPaths


@dataclass
class RunContext:
    """One run of the load: where it writes, when it started and who ran it."""

    spark: SparkSession
    root: str
    rules: RosterRules = DEFAULT_RULES
    run_ts: datetime = field(default_factory=lambda: datetime.now().replace(microsecond=0))
    user: str = field(default_factory=getpass.getuser)
    host: str = field(default_factory=socket.gethostname)

    def __post_init__(self) -> None:
        prepare(self.spark)

    @property
    def paths(self) -> LayerPaths:
        return LayerPaths(self.root.rstrip("/"))

    @property
    def stamp(self) -> str:
        return self.run_ts.strftime("%y%m%d_%H%M%S")

    def snapshot_name(self) -> str:
        """Name of a new master snapshot: the run time and the attempt, so names sort by age."""
        prefix = f"{self.run_ts:%Y%m%d_%H%M%S}"
        earlier = FileSystem(self.spark).children(self.paths.master) + FileSystem(self.spark).children(self.paths.quarantine)
        attempts = [int(n.rpartition("_")[2]) for n in earlier if n.startswith(f"snapshot={prefix}_")]
        return f"{prefix}_{max(attempts, default=0) + 1:03d}"


# --- ingest ------------------------------------------------------------------------

def run_ingest(ctx: RunContext, lines: DataFrame, files: DataFrame, only_paths: DataFrame | None = None) -> DataFrame:
    """Load input files into the raw layer and write their ledger rows.

    ``only_paths`` (a one-column ``path`` DataFrame) restricts the load to
    those files, leaving the raw rows of every other file as they are.  Files
    whose header has no ID column or repeats a name are held back
    (``ingest.header_validation`` lists them).  Returns the ledger rows of
    this load; a restarted load replaces its own.
    """
    rules = ctx.rules
    ingest.assert_no_name_clash(files, rules)
    if "header" in files.columns:
        invalid = ingest.header_validation(files, rules).where("NOT valid").select("path")
        files = files.join(invalid, "path", "left_anti")
        lines = lines.join(invalid.withColumnRenamed("path", "source_path"), "source_path", "left_anti")
    if only_paths is not None:
        files = files.join(only_paths, "path", "left_semi")
        lines = lines.join(only_paths.withColumnRenamed("path", "source_path"), "source_path", "left_semi")
    listed = ingest.periods_of_files(ingest.list_landing_inputs(files, rules), rules)
    filled = lines.select(F.col("source_path").alias("path")).distinct()
    io.write_raw(ingest.gathered_by_file(ingest.raw_layer(lines, rules), rules), ctx.paths.raw, emptied=listed.join(filled, "path", "left_anti"))
    io.write_report(ingest.ingest_ledger(lines, files, ctx.run_ts, rules), f"{ctx.paths.ledger}/run={ctx.stamp}")
    return io.read_ledger(ctx.spark, ctx.paths.ledger).where(F.col("Timestamp") == F.lit(ctx.run_ts))


# --- conform -------------------------------------------------------------------------

def run_conform(ctx: RunContext, periods: io.Periods | None = None) -> None:
    """Rebuild the cleaned layer from the raw layer: all of it, or only ``periods``; no others are read then."""
    if not FileSystem(ctx.spark).exists(ctx.paths.raw):
        raise FileNotFoundError(f"raw layer missing: {ctx.paths.raw}")
    raw = io.read_raw(ctx.spark, ctx.paths.raw, ctx.rules)
    if periods is not None:
        raw = raw.where(io.in_periods(periods))
    io.write_clean(conform.conform(raw, ctx.rules), ctx.paths.clean, periods)


# --- publish ---------------------------------------------------------------------------

def run_publish(ctx: RunContext, centres: DataFrame, periods: io.Periods | None = None) -> str:
    """Deduplicate and enrich the cleaned layer; write master, quarantine and extracts.

    With ``periods`` only those are read from the cleaned layer and recomputed: the rows
    of other periods are carried over from the current master and
    quarantine, which is exact because duplicates never cross periods.  The
    new master snapshot is written next to the previous ones and is only
    read once complete; readers then take it alone.  Returns its folder.
    """
    rules = ctx.rules
    silver = io.read_clean(ctx.spark, ctx.paths.clean)
    previous = io.read_latest_snapshot(ctx.spark, ctx.paths.master) if periods is not None else None
    if previous is not None:
        silver = silver.where(io.in_periods(periods))
    scope = network_scope(centres)
    rows = gold.enrich(dedup.counted_copies(silver), scope, rules)
    if previous is not None:
        rows = rows.unionByName(previous.where(~io.in_periods(periods)).withColumn("copies", F.lit(1).cast("long")))
    # Both tables are written from the same sorted rows.
    ranked = gold.ranked(rows).persist(StorageLevel.DISK_ONLY)
    copies = dedup.with_fingerprint(ranked, rules)
    quarantine = gold.quarantine_rows(dedup.quarantined_copies(copies, rules), scope, rules)
    if previous is not None:
        old_quarantine = io.read_latest_quarantine(ctx.spark, ctx.paths.quarantine)
        if old_quarantine is not None:
            quarantine = old_quarantine.where(~io.in_periods(periods)).unionByName(quarantine)
    name = ctx.snapshot_name()
    io.write_quarantine(quarantine, ctx.paths.quarantine, name)
    snapshot = io.write_snapshot(gold.first_copies(ranked), ctx.paths.master, name)
    ranked.unpersist()
    published = io.read_latest_snapshot(ctx.spark, ctx.paths.master)
    io.write_extracts(gold.cutoff_slice(published, rules), ctx.paths.extracts)
    return snapshot


# --- audit ---------------------------------------------------------------------------------

def audit_frame(ctx: RunContext, centres: DataFrame) -> DataFrame:
    """The audit report of the written layers; missing rows are looked for only in periods whose checksums differ."""
    raw = io.read_raw(ctx.spark, ctx.paths.raw, ctx.rules)
    silver = io.read_clean(ctx.spark, ctx.paths.clean)
    master = io.read_latest_snapshot(ctx.spark, ctx.paths.master)
    if master is None:
        raise FileNotFoundError(f"no complete master snapshot under {ctx.paths.master}")
    scope = network_scope(centres)
    quarantine = io.read_latest_quarantine(ctx.spark, ctx.paths.quarantine)
    differing = audit.differing_periods(silver, master, quarantine, scope, ctx.rules).collect()
    suspect = io.in_periods([(r["anio"], r["mes"]) for r in differing])
    missing = audit.missing_rows(silver.where(suspect), master.where(suspect), scope, ctx.rules)
    return audit.audit_report(raw, silver, master, scope, ctx.run_ts, ctx.user, ctx.host, ctx.rules, missing)


def audit_path(ctx: RunContext) -> str:
    return f"{ctx.paths.audit}/audit_{ctx.stamp}.csv"


def run_audit(ctx: RunContext, centres: DataFrame) -> DataFrame:
    """Write this run's audit report as a timestamped CSV and return its rows; a restarted run replaces its own."""
    path = audit_path(ctx)
    io.write_report(audit_frame(ctx, centres), path)
    return io.read_report(ctx.spark, path, io.AUDIT_SCHEMA)


# --- totals and manifest ---------------------------------------------------------------------

def layer_totals(ctx: RunContext) -> DataFrame:
    """One row: input lines, those of the latest load of each file and of all loads, and the rows of every layer.

    The run's audit report has counted all layers but the quarantine.  What neither the master nor the quarantine holds of
    the cleaned layer is out of scope.
    """
    loads = io.read_ledger(ctx.spark, ctx.paths.ledger)
    latest = loads.groupBy("Archivo", "Periodo").agg(
        F.max_by("Filas_Leidas", "Timestamp").alias("latest"), F.sum("Filas_Leidas").alias("ever")
    )
    lines = latest.agg(F.sum("latest").alias("latest"), F.sum("ever").alias("ever")).first()
    report = io.read_report(ctx.spark, audit_path(ctx), io.AUDIT_SCHEMA)
    counted = {r["ETAPA"]: r for r in report.groupBy("ETAPA").agg(F.sum("IN").alias("IN"), F.sum("OUT").alias("OUT")).collect()}
    raw, silver = (counted[audit.STAGE_RAW_TO_CLEAN][c] if counted else 0 for c in ("IN", "OUT"))
    master = counted[audit.STAGE_CLEAN_TO_MASTER]["OUT"] if counted else 0
    held = io.read_latest_quarantine(ctx.spark, ctx.paths.quarantine).count()
    row = (lines["latest"] or 0, lines["ever"] or 0, raw, silver, master, held, silver - master - held)
    return ctx.spark.createDataFrame([row], ", ".join(f"{name} bigint" for name in TOTALS))


def settings_digest(ctx: RunContext, centres: DataFrame) -> str:
    """Digest of what a run depends on besides its input files: the rules and the scope list."""
    names = F.array_join(F.sort_array(F.collect_set("name")), "\n")
    return network_scope(centres).frame.agg(F.sha2(F.concat_ws("\n", F.lit(repr(ctx.rules)), names), 256)).first()[0]


def store_state(ctx: RunContext, files: DataFrame, centres: DataFrame) -> DataFrame:
    """Record the totals, settings and inputs of a completed load for the next change detection."""
    totals = layer_totals(ctx).withColumn("settings", F.lit(settings_digest(ctx, centres)))
    totals.coalesce(1).write.mode("overwrite").parquet(ctx.paths.totals)
    listing = ingest.list_landing_inputs(files, ctx.rules)
    listing.coalesce(1).write.mode("overwrite").parquet(ctx.paths.manifest)
    return stored_totals(ctx).select(*TOTALS)


def stored_manifest(ctx: RunContext) -> DataFrame | None:
    if not FileSystem(ctx.spark).exists(ctx.paths.manifest):
        return None
    return ctx.spark.read.parquet(ctx.paths.manifest)


def stored_totals(ctx: RunContext) -> DataFrame | None:
    if not FileSystem(ctx.spark).exists(f"{ctx.paths.totals}/{io.SUCCESS}"):
        return None
    return ctx.spark.read.parquet(ctx.paths.totals)


def up_to_date(ctx: RunContext, files: DataFrame, centres: DataFrame) -> bool:
    """Whether the last completed load had the same settings and no input is new or rewritten since."""
    manifest, totals = stored_manifest(ctx), stored_totals(ctx)
    if manifest is None or totals is None or totals.first()["settings"] != settings_digest(ctx, centres):
        return False
    return ingest.changed_inputs(files, manifest, ctx.rules).isEmpty()


# --- whole runs -------------------------------------------------------------------------------

STAGES = ("ingest", "conform", "publish", "audit")
TOTALS = ("Entrada", "Entrada_Acumulada", "Bronze", "Silver", "Gold", "Cuarentena", "FueraDeAlcance")


def stage_done(ctx: RunContext, stage: str) -> bool:
    """Whether ``stage`` of the run rooted at ``ctx.root`` has completed."""
    return FileSystem(ctx.spark).exists(ctx.paths.stage_done(ctx.stamp, stage))


def mark_stage_done(ctx: RunContext, stage: str) -> None:
    """Record that ``stage`` completed, so a restart skips it."""
    FileSystem(ctx.spark).touch(ctx.paths.stage_done(ctx.stamp, stage))


def full_run(
    ctx: RunContext, lines: DataFrame, files: DataFrame, centres: DataFrame, stop_after: str | None = None
) -> DataFrame | None:
    """Ingest, conform, publish and audit all input files; return the run totals.

    A stage whose completion marker exists for this run (same root and run
    time) is not run again, so a run restarted with the same inputs resumes after
    its last completed stage: raw rows and ledger rows are never doubled,
    and a master snapshot left half-written is ignored by readers and
    replaced.  When no input, rule or scope list has changed since the last
    finished run, no stage runs and the stored totals come back.  With ``stop_after`` the run ends after that stage and
    returns None, as a scheduler that splits the run into steps would.
    """
    if not stage_done(ctx, "ingest") and up_to_date(ctx, files, centres):
        return stored_totals(ctx).select(*TOTALS)
    steps = {
        "ingest": lambda: run_ingest(ctx, lines, files),
        "conform": lambda: run_conform(ctx),
        "publish": lambda: run_publish(ctx, centres),
        "audit": lambda: run_audit(ctx, centres),
    }
    for stage in STAGES:
        if not stage_done(ctx, stage):
            steps[stage]()
            mark_stage_done(ctx, stage)
        if stop_after == stage:
            return None
    return store_state(ctx, files, centres)


def incremental_run(ctx: RunContext, lines: DataFrame, files: DataFrame, centres: DataFrame) -> DataFrame:
    """Reload only new or rewritten files and rebuild only the periods they touch.

    Raw rows of unchanged and of deleted inputs stay as they are.  The
    fingerprint includes the period, so duplicates never cross periods and
    the cleaned rows, quarantine and master rows of untouched periods carry
    over unchanged.  Returns the master rows readers see afterwards.
    """
    manifest = stored_manifest(ctx)
    totals = stored_totals(ctx)
    if manifest is None or totals is None or totals.first()["settings"] != settings_digest(ctx, centres):
        full_run(ctx, lines, files, centres)
    else:
        changed = ingest.changed_inputs(files, manifest, ctx.rules).select("path")
        if not changed.isEmpty():
            touched = ingest.periods_of_files(changed, ctx.rules).select("anio", "mes").distinct()
            periods = [(r["anio"], r["mes"]) for r in touched.collect()]
            run_ingest(ctx, lines, files, only_paths=changed)
            run_conform(ctx, periods)
            run_publish(ctx, centres, periods)
            run_audit(ctx, centres)
            store_state(ctx, files, centres)
    master = io.read_latest_snapshot(ctx.spark, ctx.paths.master)
    if master is None:
        raise FileNotFoundError(f"no complete master snapshot under {ctx.paths.master}")
    return master
