"""Named jobs: each takes a session and the folder holding the landing tables.

The folder must hold ``roster_rows``, ``landing_files``, ``prior_manifest``
and ``health_centres`` as Parquet tables (see :mod:`rosterflow.sources.tables`).
Every job returns a DataFrame; jobs that publish layers write them under the
session's shared folder first and return what readers then see.
"""

from __future__ import annotations

import os
import secrets
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.config import DEFAULT_RULES
from rosterflow.functions.dates import parse_date
from rosterflow.functions.enrich import age_band
from rosterflow.functions import text as text_rules
from rosterflow.functions.enrich import row_hash
from rosterflow.operators import audit, dedup, enrolment, gold, ingest, models, persons, quality, release
from rosterflow.operators import conform as conform_ops
from rosterflow.operators.scope import NameList
from rosterflow.plans import stages
from rosterflow.plans.layers import RosterLayers
from rosterflow.plans.releases import Releases
from rosterflow.plans.stages import RunContext
from rosterflow.session import shared_dir
from rosterflow.sources import layers as io
from rosterflow.sources.history import PersonHistory


def _layers(spark: SparkSession, base_dir: str) -> RosterLayers:
    return RosterLayers.from_dir(spark, base_dir, DEFAULT_RULES)


# --- listing and periods ------------------------------------------------------

def list_landing_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text files a load picks up, at any depth, with size and modification time."""
    return ingest.list_landing_inputs(_layers(spark, base_dir).files)


def period_from_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period (anio, mes) and base name of every landing path."""
    return ingest.periods_of_files(_layers(spark, base_dir).files)


def changed_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input files new or rewritten since the stored manifest."""
    layers = _layers(spark, base_dir)
    return ingest.changed_inputs(layers.files, layers.tables.prior_manifest)


def header_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header check of every input file; invalid files are held back from a load."""
    return ingest.header_validation(_layers(spark, base_dir).files)


# --- raw and cleaned layers ---------------------------------------------------

def coalesce_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows mapped onto the nine canonical fields, values unchanged."""
    return _layers(spark, base_dir).aliased


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw centre name with its cleaned form."""
    rows = _layers(spark, base_dir).tables.roster_rows
    names = ("NOMBRE_CENTRO", "CENTRO_SALUD", "ESTABLECIMIENTO")
    values = rows.select(F.explode(F.array(*[F.col(c) for c in names])).alias("raw"))
    return values.where(F.col("raw").isNotNull()).distinct().select(
        "raw", text_rules.normalize_text(F.col("raw")).alias("cleaned")
    )


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw date value with the date it parses to (NULL if invalid)."""
    rows = _layers(spark, base_dir).tables.roster_rows
    names = ("FECHA_NACIMIENTO", "FECHA_NAC", "FECHA_CORTE")
    values = rows.select(F.explode(F.array(*[F.col(c) for c in names])).alias("raw"))
    return values.where(F.col("raw").isNotNull()).distinct().select("raw", parse_date(F.col("raw")).alias("parsed"))


def row_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows with their duplicate fingerprint."""
    return _layers(spark, base_dir).hashed


def person_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (RUN, DV) pairs of the cleaned layer with the person identifier."""
    from rosterflow.functions.identity import person_id as pid

    silver = _layers(spark, base_dir).silver
    return silver.select("RUN", "DV").distinct().withColumn("ID_PCTE", pid(F.col("RUN"), F.col("DV")))


def scope_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cleaned centre names with their network membership flag."""
    layers = _layers(spark, base_dir)
    names = layers.silver.select("NOMBRE_CENTRO").distinct()
    return layers.scope.contains(names, "NOMBRE_CENTRO", "__in").select(
        "NOMBRE_CENTRO", F.when(F.col("__in"), "SI").otherwise("NO").alias("DSM_TCO")
    )


def gender_recode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cleaned gender codes with their published label."""
    from rosterflow.functions.enrich import gender_label

    silver = _layers(spark, base_dir).silver
    return silver.select("GENERO").distinct().withColumn("GENERO_NORMALIZADO", gender_label(F.col("GENERO"), DEFAULT_RULES))


def age_at_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows with the age at their cut-off date."""
    from rosterflow.functions.enrich import age_at

    silver = _layers(spark, base_dir).silver
    return silver.withColumn("EDAD_EN_FECHA_CORTE", age_at(F.col("FECHA_NACIMIENTO"), F.col("FECHA_CORTE")))


def age_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ages of the cleaned layer with their published age band."""
    ages = age_at_cutoff(spark, base_dir).select("EDAD_EN_FECHA_CORTE").distinct()
    return ages.withColumn("GRUPO_ETARIO", age_band(F.col("EDAD_EN_FECHA_CORTE"), DEFAULT_RULES))


# --- duplicates and master ----------------------------------------------------

def dedup_survivors(spark: SparkSession, base_dir: str) -> DataFrame:
    """One cleaned row per fingerprint: the copy from the greatest file name."""
    return _layers(spark, base_dir).survivors


def duplicate_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every later copy of a repeated cleaned row, with derived columns and rank."""
    return _layers(spark, base_dir).quarantine


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of cleaned rows quarantined as duplicates."""
    return dedup.duplicate_count(_layers(spark, base_dir).ranked_hashes)


def master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published master, computed without writing it."""
    return _layers(spark, base_dir).master


def cutoff_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years that have a September cut-off extract."""
    return gold.cutoff_years(_layers(spark, base_dir).master)


# --- analytics over the master -------------------------------------------------

def september_enrolment_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolments of each network centre at each September cut-off by gender and age band."""
    return enrolment.september_enrolment_by_group(_layers(spark, base_dir).master)


def monthly_enrolment_by_centre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct persons and accepted persons per centre and month."""
    return enrolment.monthly_enrolment_by_centre(_layers(spark, base_dir).master)


def new_and_lost_enrolments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons new, lost and staying per centre against the previous month."""
    return enrolment.new_and_lost_enrolments(_layers(spark, base_dir).master)


def centre_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons moving between centres from one month to the next."""
    return enrolment.centre_transfers(_layers(spark, base_dir).master)


def enrolment_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How complete each centre's monthly count was one to twelve months on, before late files had arrived."""
    layers = _layers(spark, base_dir)
    return enrolment.enrolment_revisions(layers.silver, layers.files, layers.scope)


def multi_centre_same_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons listed at two or more centres in the same period."""
    return enrolment.multi_centre_same_period(_layers(spark, base_dir).master)


def enrolment_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous enrolment spells of each person."""
    return enrolment.enrolment_spells(_layers(spark, base_dir).master)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention of first-month cohorts over the following twelve months."""
    return enrolment.cohort_retention(_layers(spark, base_dir).master)


def age_pyramid_september(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct persons by age band and gender at each September cut-off."""
    return enrolment.age_pyramid_september(_layers(spark, base_dir).master)


def rejection_rate_by_centre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rejected enrolments per centre and period."""
    return enrolment.rejection_rate_by_centre(_layers(spark, base_dir).master)


def tier_mix_by_centre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insurance-tier mix of each centre at each September cut-off."""
    return enrolment.tier_mix_by_centre(_layers(spark, base_dir).master)


def september_year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each centre's September persons against the previous September."""
    return enrolment.september_year_over_year(_layers(spark, base_dir).master)


def person_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's latest month in the master and the centres then."""
    return enrolment.person_current_state(_layers(spark, base_dir).master)


def person_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """One agreed record for each real person, however their ID was written."""
    return persons.person_index(_layers(spark, base_dir).master)


def settled_enrolments(spark: SparkSession, base_dir: str) -> DataFrame:
    """One centre for each person and month, so that the centres' populations add up to the network's."""
    return persons.settled_enrolments(_layers(spark, base_dir).master)


def person_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every month into a new history table and return the versions of each person's centre, tier and status."""
    history = PersonHistory(spark, f"{_new_run(spark).paths.root}/history")
    history.merge(enrolment.monthly_person_state(_layers(spark, base_dir).master), months=None)
    return history.read()


def birth_date_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons recorded with more than one birth date."""
    return enrolment.birth_date_conflicts(_layers(spark, base_dir).master)


def sex_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons recorded both as female and male."""
    return enrolment.sex_conflicts(_layers(spark, base_dir).master)


def id_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """ID bodies split across several person IDs."""
    return enrolment.id_variants(_layers(spark, base_dir).master)


def approx_distinct_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct persons per centre and period."""
    return enrolment.approx_distinct_persons(_layers(spark, base_dir).master)


def approx_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile age per centre at each September cut-off."""
    return enrolment.approx_age_quantiles(_layers(spark, base_dir).master)


# --- quality ---------------------------------------------------------------------

def check_digit_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: IDs whose check digit agrees with the modulo-11 rule."""
    return quality.check_digit_validity(_layers(spark, base_dir).silver)


def id_format_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: how raw IDs are written."""
    return quality.id_format_profile(_layers(spark, base_dir).aliased)


def date_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file and date field: missing and unparseable values."""
    return quality.date_parse_failures(_layers(spark, base_dir).aliased)


def implausible_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows with a negative age or one above 110."""
    return quality.implausible_ages(age_at_cutoff(spark, base_dir))


def cutoff_period_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose cut-off date falls outside their folder period."""
    return quality.cutoff_period_mismatch(_layers(spark, base_dir).silver)


def unknown_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned centre names missing from the catalogue."""
    layers = _layers(spark, base_dir)
    return quality.unknown_centres(layers.silver, layers.catalogue)


def centre_name_code_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose centre name and code point to different catalogue centres."""
    layers = _layers(spark, base_dir)
    return quality.centre_name_code_mismatch(layers.silver, layers.centres)


def header_dialect_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header spellings delivered over time."""
    layers = _layers(spark, base_dir)
    return quality.header_dialect_profile(layers.files, layers.lines)


def resent_file_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: rows also delivered by another file of the same period."""
    return quality.resent_file_overlap(dedup.hashes_per_file(_layers(spark, base_dir).hashed))


def quarantine_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: rows quarantined and rows surviving deduplication."""
    return dedup.copies_by_file(_layers(spark, base_dir).ranked_hashes)


def recover_misspelt_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolments missing from the master only because of their centre's name, ready to add."""
    layers = _layers(spark, base_dir)
    return quality.recover_misspelt_centres(layers.survivors, layers.master, layers.centres)


def research_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """The September extracts with coded persons and no small groups.

    The key comes from the environment variable ROSTER_RELEASE_KEY. Without one, each release gets a key of its own,
    so persons can't be followed from one release to the next.
    """
    key = os.environ.get("ROSTER_RELEASE_KEY") or secrets.token_hex(32)
    return release.research_release(gold.cutoff_slice(_layers(spark, base_dir).master), key)


def out_of_scope_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surviving rows dropped as out of scope, per period and centre."""
    layers = _layers(spark, base_dir)
    return quality.out_of_scope_summary(layers.out_of_scope, layers.catalogue)


def late_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input files delivered more than a month after their period ended."""
    return quality.late_file_report(_layers(spark, base_dir).files)


def period_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and lines per calendar month between the first and last period."""
    layers = _layers(spark, base_dir)
    return quality.period_completeness(layers.files, layers.lines)


def file_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scorecard of every loaded file."""
    layers = _layers(spark, base_dir)
    return quality.file_quality_scorecard(layers.raw, dedup.copies_by_file(layers.ranked_hashes), layers.scope)


def frequent_centre_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most frequent raw spellings of each catalogue centre."""
    layers = _layers(spark, base_dir)
    codes = NameList.from_column(layers.centres, "cod_centro")
    return quality.frequent_centre_spellings(layers.aliased, codes)


def fuzzy_centre_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest catalogue centre for each unknown cleaned centre name.

    Two of the columns differ only in case, so the result belongs to a session of its own that tells them apart.
    """
    cased = spark.newSession()
    cased.conf.set("spark.sql.caseSensitive", "true")
    layers = _layers(cased, base_dir)
    return quality.fuzzy_centre_matching(layers.silver, layers.centres, layers.catalogue)


# --- jobs that write the layers ------------------------------------------------------

def _new_run(spark: SparkSession) -> RunContext:
    """A run writing under a fresh folder of the session's shared folder."""
    return RunContext(spark, f"{shared_dir(spark)}/rosterflow-runs/{uuid.uuid4().hex}")


def landing_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every input file into the raw layer and the ledger; return the raw rows written."""
    layers = _layers(spark, base_dir)
    ctx = _new_run(spark)
    stages.run_ingest(ctx, layers.lines, layers.files)
    return io.read_raw(spark, ctx.paths.raw)


def ingest_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every input file and return the ledger rows the load appended."""
    layers = _layers(spark, base_dir)
    ctx = _new_run(spark)
    stages.run_ingest(ctx, layers.lines, layers.files)
    return io.read_ledger(spark, ctx.paths.ledger)


def silver_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load and conform every input file; return the cleaned layer written."""
    layers = _layers(spark, base_dir)
    ctx = _new_run(spark)
    stages.run_ingest(ctx, layers.lines, layers.files)
    stages.run_conform(ctx)
    return io.read_clean(spark, ctx.paths.clean)


def _published(spark: SparkSession, base_dir: str) -> tuple[RosterLayers, RunContext]:
    layers = _layers(spark, base_dir)
    ctx = _new_run(spark)
    stages.run_ingest(ctx, layers.lines, layers.files)
    stages.run_conform(ctx)
    stages.run_publish(ctx, layers.centres)
    return layers, ctx


def gold_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, conform and publish; return the master snapshot readers now see."""
    _, ctx = _published(spark, base_dir)
    return io.read_latest_snapshot(spark, ctx.paths.master)


def repaired_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the master and fill its missing birth dates and genders from each person's other months."""
    _, ctx = _published(spark, base_dir)
    return persons.repaired_master(io.read_latest_snapshot(spark, ctx.paths.master))


# When the master was released.
RELEASE_TIMES = (datetime(2023, 1, 1), datetime(2024, 1, 1), datetime(2025, 1, 1), datetime(2026, 4, 1))


def release_all(layers: RosterLayers) -> tuple[Releases, DataFrame]:
    """Release the master at each of RELEASE_TIMES from the files delivered by then; also return the totals of each."""
    releases = Releases(layers.spark, _new_run(layers.spark).root, layers.centres)
    totals = None
    for time in RELEASE_TIMES:
        delivered = layers.files.where(F.col("modified_at") < F.lit(str(time)).cast("timestamp_ntz"))
        row = releases.publish(time, layers.lines, delivered)
        totals = row if totals is None else totals.unionByName(row)
    return releases, totals


def master_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release the master as deliveries accumulate: totals of each release, and whether its snapshot is still kept."""
    releases, totals = release_all(_layers(spark, base_dir))
    return totals.withColumn("kept", F.col("snapshot").isin(releases.complete())).drop("snapshot")


def cutoff_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, conform and publish; return the rows of the yearly September extracts written."""
    _, ctx = _published(spark, base_dir)
    if not io.FileSystem(spark).exists(ctx.paths.extracts):
        return io.read_latest_snapshot(spark, ctx.paths.master).limit(0)
    return io.read_extracts(spark, ctx.paths.extracts)


def layer_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, conform, publish and audit; return the audit report written."""
    layers, ctx = _published(spark, base_dir)
    return stages.run_audit(ctx, layers.centres)


def roster_full_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole load over every input file; return the run totals."""
    layers = _layers(spark, base_dir)
    return stages.full_run(_new_run(spark), layers.lines, layers.files, layers.centres)


def layer_invariants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole load and check the accounting identities between its layers."""
    layers = _layers(spark, base_dir)
    ctx = _new_run(spark)
    stages.full_run(ctx, layers.lines, layers.files, layers.centres)
    raw = io.read_raw(spark, ctx.paths.raw)
    silver = io.read_clean(spark, ctx.paths.clean)
    master = io.read_latest_snapshot(spark, ctx.paths.master)
    scope = layers.scope
    survivors = dedup.with_fingerprint(dedup.distinct_rows(silver))
    return audit.layer_invariants(
        ledger=io.read_ledger(spark, ctx.paths.ledger),
        raw=raw,
        silver=silver,
        blank_ids=conform_ops.blank_id_rows(raw),
        master_with_hash=master.withColumn("ROW_HASH", row_hash(DEFAULT_RULES)),
        quarantine=io.read_latest_quarantine(spark, ctx.paths.quarantine),
        out_of_scope=gold.out_of_scope_survivors(survivors, scope),
        audit=io.read_report(spark, stages.audit_path(ctx), io.AUDIT_SCHEMA),
    )


# --- models ----------------------------------------------------------------------------

def rejection_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejection probability of every 2025 survivor, learnt from survivors up to 2024."""
    layers = _layers(spark, base_dir)
    enriched = gold.enrich(layers.survivors, layers.scope)
    return models.rejection_risk(enriched, last_train_year=2024, score_year=2025)


def enrolment_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly persons per centre for July to December 2025, fitted on months up to June 2025."""
    monthly = enrolment.monthly_enrolment_by_centre(_layers(spark, base_dir).master)
    return models.forecast_enrolment(monthly, fit_end=(2025, 6), horizon=6)


def centre_transfer_stationary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-run share of persons per centre implied by month-to-month movements."""
    transitions = models.single_centre_transitions(_layers(spark, base_dir).master)
    return models.stationary_distribution(transitions)
