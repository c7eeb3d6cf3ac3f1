"""Layer folders: where each layer lives under a run root, and how it is written and read.

Layout under ``root``::

    raw/anio=../mes=../source_file=../part-*.parquet   raw layer, one partition per file
    clean/anio=../mes=../part-*.parquet                cleaned layer
    master/snapshot=<run time>/part-*.parquet          master snapshots, newest complete one is current
    quarantine/snapshot=<run time>/part-*.parquet      duplicate quarantine, one version per master snapshot
    extracts/extract_anio=<year>/part-*.parquet        September extracts, one per year
    ledger/run=<run time>/part-*.csv                   ingest ledger, one folder per load
    audit/audit_<run time>.csv/part-*.csv              audit report, one per run
    manifest/part-*.parquet                            listing of the inputs of the last complete load
    totals/part-*.parquet                              totals of that load, and what it depended on besides the files

All paths go through Spark's file system layer, so ``root`` may be any
Hadoop-compatible URI shared by the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.config import DEFAULT_RULES, MASTER_COLUMNS, QUARANTINE_COLUMNS, SILVER_COLUMNS, RosterRules

BOM = "\ufeff"
SUCCESS = "_SUCCESS"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("Archivo", T.StringType()),
        T.StructField("Periodo", T.StringType()),
        T.StructField("Filas_Leidas", T.LongType()),
        T.StructField("Estado", T.StringType()),
        T.StructField("Timestamp", T.TimestampType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("Timestamp_Ejecucion", T.TimestampType()),
        *[T.StructField(c, T.StringType()) for c in ("Usuario_Ejecutor", "Maquina", "Periodo_Auditado", "ETAPA")],
        *[T.StructField(c, T.LongType()) for c in ("IN", "OUT", "DIFF")],
        T.StructField("PCT", T.DoubleType()),
        T.StructField("MISSING", T.LongType()),
    ]
)


def _type_of(column: str) -> T.DataType:
    if column.startswith("FECHA"):
        return T.DateType()
    if column in ("anio", "mes"):
        return T.IntegerType()
    if column in ("EDAD_EN_FECHA_CORTE", "rn"):
        return T.LongType()
    return T.StringType()


MASTER_SCHEMA = T.StructType([T.StructField(c, _type_of(c)) for c in MASTER_COLUMNS])
QUARANTINE_SCHEMA = T.StructType([T.StructField(c, _type_of(c)) for c in QUARANTINE_COLUMNS])

SILVER_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DateType() if c.startswith("FECHA") else T.IntegerType() if c in ("anio", "mes") else T.StringType())
        for c in SILVER_COLUMNS
    ]
)


def raw_schema(rules: RosterRules = DEFAULT_RULES) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in rules.raw_columns]
        + [
            T.StructField("anio", T.IntegerType()),
            T.StructField("mes", T.IntegerType()),
            T.StructField("source_file", T.StringType()),
        ]
    )


class FileSystem:
    """Minimal file operations through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def children(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(path).listStatus(self._path(path)))

    def delete(self, path: str) -> None:
        self._fs(path).delete(self._path(path), True)

    def touch(self, path: str) -> None:
        """Create an empty file (a marker), replacing one that exists."""
        self._fs(path).create(self._path(path), True).close()


@dataclass(frozen=True)
class LayerPaths:
    """Folders of every layer under one run root."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def master(self) -> str:
        return f"{self.root}/master"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def extracts(self) -> str:
        return f"{self.root}/extracts"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def manifest(self) -> str:
        return f"{self.root}/manifest"

    @property
    def totals(self) -> str:
        return f"{self.root}/totals"

    def stage_done(self, run: str, stage: str) -> str:
        """Marker written once ``stage`` of run ``run`` has completed."""
        return f"{self.root}/_stages/{run}/{stage}.done"


Periods = list[tuple[int, int]]


def in_periods(periods: Periods) -> Column:
    """Whether a row belongs to one of the (anio, mes) periods; on a layer stored by period, only those are read."""
    return reduce(or_, [(F.col("anio") == anio) & (F.col("mes") == mes) for anio, mes in periods], F.lit(False))


def period_marks(spark: SparkSession, periods: Periods) -> DataFrame:
    """An otherwise empty row for each period.

    Overwriting partitions leaves alone those that get no rows, so a period that lost all of its rows is written with a mark.
    """
    return spark.createDataFrame(periods, "anio int, mes int")


# --- raw layer ------------------------------------------------------------------

def write_raw(raw: DataFrame, path: str, emptied: DataFrame | None = None) -> None:
    """Write raw rows partitioned by period and file, replacing only the files present.

    ``emptied`` (anio, mes, source_file) names loaded files without lines.  Each gets a row marked ``vacant``, which
    takes the place of lines from an earlier load and which readers skip.  Every task writes a
    file for each partition it holds, so the rows of a source file should come together.
    """
    if emptied is not None:
        marks = emptied.select("anio", "mes", "source_file", F.lit(True).alias("vacant"))
        raw = raw.unionByName(marks, allowMissingColumns=True)
    (
        raw.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("anio", "mes", "source_file")
        .parquet(path)
    )


def read_raw(spark: SparkSession, path: str, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    schema = raw_schema(rules)
    marked = T.StructType([*schema.fields, T.StructField("vacant", T.BooleanType())])
    return spark.read.schema(marked).parquet(path).where("vacant IS NULL").select(*schema.fieldNames())


# --- cleaned layer ----------------------------------------------------------------

def write_clean(silver: DataFrame, path: str, periods: Periods | None = None) -> None:
    """Write the cleaned layer partitioned by period.

    By default the whole layer is replaced; with ``periods`` only those are, also if they have no rows left: each gets a
    row without an ID, which readers skip.  Rows stay where they are, and each task writes a file for every period it holds;
    therefore a task takes several parts of the input.
    """
    if periods is not None:
        marks = period_marks(silver.sparkSession, periods).withColumn("RUN", F.lit(""))
        silver = silver.unionByName(marks, allowMissingColumns=True)
    cores = silver.sparkSession.sparkContext.defaultParallelism
    (
        silver.coalesce(max(cores, silver.rdd.getNumPartitions() // 4))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if periods is None else "dynamic")
        .partitionBy("anio", "mes")
        .parquet(path)
    )


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    if not FileSystem(spark).exists(path):
        raise FileNotFoundError(f"cleaned layer missing: {path}")
    return spark.read.schema(SILVER_SCHEMA).parquet(path).where("RUN != ''").select(*SILVER_COLUMNS)


# --- master snapshots ---------------------------------------------------------------

def complete_snapshots(spark: SparkSession, master_root: str) -> list[str]:
    """Names of snapshots whose write finished (they hold the success marker), oldest first."""
    fs = FileSystem(spark)
    return [
        name
        for name in fs.children(master_root)
        if name.startswith("snapshot=") and fs.exists(f"{master_root}/{name}/{SUCCESS}")
    ]


def write_snapshot(master_sorted: DataFrame, master_root: str, name: str, rows_per_group: int = 1_000_000) -> str:
    """Write a new master snapshot; it becomes visible only once complete."""
    path = f"{master_root}/snapshot={name}"
    (
        master_sorted.write.mode("errorifexists")
        .option("compression", "zstd")
        .option("parquet.compression.codec.zstd.level", "10")
        .option("parquet.block.row.count.limit", str(rows_per_group))
        .parquet(path)
    )
    return path


def read_latest_snapshot(spark: SparkSession, master_root: str) -> DataFrame | None:
    """The newest complete master snapshot, or None when there is none."""
    names = complete_snapshots(spark, master_root)
    if not names:
        return None
    return spark.read.parquet(f"{master_root}/{names[-1]}").select(*MASTER_COLUMNS)


# --- quarantine and extracts ----------------------------------------------------------

def write_quarantine(quarantine: DataFrame, root: str, name: str) -> str:
    """Write a quarantine version next to the master snapshot of the same name.

    An empty table is written when there are no duplicates.
    """
    path = f"{root}/snapshot={name}"
    quarantine.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def read_latest_quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete quarantine version, or None."""
    names = complete_snapshots(spark, root)
    if not names:
        return None
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{root}/{names[-1]}")


def write_extracts(cutoff_rows: DataFrame, path: str) -> None:
    """One compressed extract per year, in place of all earlier ones; files keep their ``anio`` column."""
    (
        cutoff_rows.withColumn("extract_anio", F.col("anio"))
        .write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "static")
        .partitionBy("extract_anio")
        .parquet(path)
    )


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MASTER_SCHEMA).parquet(path).select(*MASTER_COLUMNS)


# --- reports --------------------------------------------------------------------------

def with_bom_header(df: DataFrame) -> DataFrame:
    """Prefix the first column name with a UTF-8 byte-order mark, as spreadsheet tools expect."""
    first = df.columns[0]
    return df.withColumnRenamed(first, BOM + first)


def write_report(df: DataFrame, path: str) -> None:
    """CSV with a byte-order mark and one header line per file, in place of an earlier attempt at the same report."""
    (
        with_bom_header(df)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a report, or of all reports in a folder."""
    reader = spark.read.schema(schema).option("header", "true").option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
    return reader.csv(path).select(*schema.fieldNames())


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """Every ledger row ever appended, or None when no ledger exists yet."""
    return read_report(spark, path, LEDGER_SCHEMA) if FileSystem(spark).exists(path) else None
