"""The preprocessing job: raw ledger shards to the 46-column model table.

Stages, each written as a table so a rerun resumes from the last finished one
and later stages read a short lineage. The model table is written ordered by due
date; the others, which the next stage shuffles again, are not:

0. invoices   - cleaned, typed invoice lines (plus the funnel and quarantine);
1. receivables - one row per customer and due date;
2. history    - receivables with the 28 history columns;
3. model table - history with the calendar features and labels.

The ``*_query`` style functions take ``(spark, base_dir)`` where ``base_dir``
holds the exports as ``<shard>.parquet`` and return DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.operators import cleaning, summaries
from duesight.operators.history import DEFAULT_LOOKBACK_MONTHS, HISTORY_COLUMNS, add_history
from duesight.operators.receivables import (
    LABEL_COLUMNS, RECEIVABLE_COLUMNS, add_labels, consolidate, money_as_double,
)
from duesight.session import work_path
from duesight.sources.ledger import LEDGER_SHARDS, read_ledger_dir, read_shard, shard_paths, table_path
from duesight.sources.sinks import inputs_key, resumable_stage
from duesight.sources.tables import read_customer_accounts

MODEL_TABLE_COLUMNS = RECEIVABLE_COLUMNS + HISTORY_COLUMNS + LABEL_COLUMNS


def raw_ledger(spark: SparkSession, base_dir: str,
               shards: Sequence[str] = LEDGER_SHARDS) -> DataFrame:
    return read_ledger_dir(spark, base_dir, shards)


def invoices(spark: SparkSession, base_dir: str, keep_shard: bool = False) -> DataFrame:
    return cleaning.clean_invoices(raw_ledger(spark, base_dir), keep_shard=keep_shard)


def receivables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receivables with exact decimal money (internal form)."""
    return consolidate(invoices(spark, base_dir))


def labelled_receivables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receivables with calendar features and labels (internal form)."""
    return add_labels(receivables(spark, base_dir))


def model_table(spark: SparkSession, base_dir: str,
                lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
                point_in_time: bool = False) -> DataFrame:
    """The model table, money as double, from receivables written once to a
    fresh folder below the shared work folder."""
    out = work_path(spark, "model_table", fresh=True)
    hist = add_history(staged_labelled_receivables(spark, base_dir, out), lookback_months, point_in_time)
    return money_as_double(hist.select(*MODEL_TABLE_COLUMNS))


_WRITTEN: dict = {}


def shared_model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model table of ``base_dir``, written once per session and state of the
    exports, and read back.

    Training, search and scoring jobs each make several passes (scaler fit,
    weights, fits, predictions); they share one stored copy instead of
    re-running the preprocessing for every pass.
    """
    key = (spark.sparkContext.applicationId, inputs_key(spark, list(shard_paths(base_dir).values())))
    if key not in _WRITTEN:
        path = work_path(spark, "shared_model_table", fresh=True)
        model_table(spark, base_dir).write.parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(_WRITTEN[key])


# Query functions of (spark, base_dir).

def clean_ledger_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned invoices; the run also writes the invoice table, the quarantine
    and the funnel below the shared work folder and returns the written table."""
    out = work_path(spark, "clean_ledger_invoices", fresh=True)
    return run_ledger_cleaning(spark, base_dir, out)


def cleaning_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel(raw_ledger(spark, base_dir), shards=LEDGER_SHARDS)


def quarantined_ledger_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.quarantined_lines(raw_ledger(spark, base_dir))


def repeated_ledger_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.repeated_documents(invoices(spark, base_dir, keep_shard=True))


def consolidate_receivables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receivables; the run writes the table ordered by due date and returns it."""
    out = work_path(spark, "consolidate_receivables", fresh=True)
    table = resumable_stage(spark, out, lambda: receivables(spark, base_dir))
    return money_as_double(table.select(*RECEIVABLE_COLUMNS))


def receivable_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    df = labelled_receivables(spark, base_dir)
    return money_as_double(df.select(*RECEIVABLE_COLUMNS, *LABEL_COLUMNS))


def staged_labelled_receivables(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Labelled receivables read back from a receivables table written once.

    The history job reads receivables several times (the paid-history window,
    the running sums and both sides of the open-items join); a written table
    in the shared folder gives each read a short lineage instead of a fresh
    parse and consolidation of the raw exports.
    """
    rec = resumable_stage(spark, f"{out_dir}/receivables", lambda: receivables(spark, base_dir))
    return add_labels(rec)


def receivable_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receivables with the 28 history columns; written ordered by due date."""
    out = work_path(spark, "receivable_history_features", fresh=True)
    table = resumable_stage(
        spark, f"{out}/history",
        lambda: add_history(staged_labelled_receivables(spark, base_dir, out))
        .select(*RECEIVABLE_COLUMNS, *HISTORY_COLUMNS))
    return money_as_double(table)


def point_in_time_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_path(spark, "point_in_time_history_features", fresh=True)
    hist = add_history(staged_labelled_receivables(spark, base_dir, out), point_in_time=True)
    return money_as_double(hist.select("CustomerKey", "DueDate", *HISTORY_COLUMNS))


def short_lookback_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_path(spark, "short_lookback_history_features", fresh=True)
    hist = add_history(staged_labelled_receivables(spark, base_dir, out), lookback_months=1)
    return money_as_double(hist.select("CustomerKey", "DueDate", *HISTORY_COLUMNS))


def build_model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole staged preprocessing job in a fresh work folder."""
    out = work_path(spark, "build_model_table", fresh=True)
    return run_preprocessing(spark, base_dir, out)


# Jobs that write.

def stage_folder(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """The folder in ``out_dir`` for stages made from the present exports in ``base_dir``."""
    return f"{out_dir}/{inputs_key(spark, list(shard_paths(base_dir).values()))}"


def run_ledger_cleaning(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the invoice table, the quarantined lines and the funnel."""
    raw, stages = raw_ledger(spark, base_dir), stage_folder(spark, base_dir, out_dir)
    resumable_stage(spark, f"{stages}/quarantine", lambda: cleaning.quarantined_lines(raw), order_by=None)
    written_funnel(spark, base_dir, stages)
    return resumable_stage(spark, f"{stages}/invoices", lambda: cleaning.clean_invoices(raw), order_by=())


def written_funnel(spark: SparkSession, base_dir: str, stages: str) -> DataFrame:
    """The cleaning funnel kept in the stage folder ``stages``, written if absent."""
    return resumable_stage(spark, f"{stages}/funnel", lambda: cleaning.cleaning_funnel(raw_ledger(spark, base_dir), shards=LEDGER_SHARDS), order_by=("Shard",))


def run_preprocessing(spark: SparkSession, base_dir: str, out_dir: str,
                      lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
                      point_in_time: bool = False) -> DataFrame:
    """Run stages 0-3 into ``out_dir``, skipping stages already finished there.

    A stage is reused only for unchanged exports and equal parameters, which
    its folder's name stands for. Returns the written model table with money as
    double.
    """
    stages = stage_folder(spark, base_dir, out_dir)
    # Consolidation re-shuffles the invoices by customer, so they are not sorted globally.
    inv = resumable_stage(spark, f"{stages}/invoices", lambda: invoices(spark, base_dir), order_by=())
    written_funnel(spark, base_dir, stages)
    rec = resumable_stage(spark, f"{stages}/receivables", lambda: consolidate(inv), order_by=())
    variant = f"{stages}/{lookback_months}_months" + ("_point_in_time" if point_in_time else "")
    hist = resumable_stage(
        spark, f"{variant}/history",
        lambda: add_history(add_labels(rec), lookback_months, point_in_time)
        .select(*RECEIVABLE_COLUMNS, *HISTORY_COLUMNS), order_by=())
    table = resumable_stage(
        spark, f"{variant}/model_table",
        lambda: money_as_double(add_labels(hist).select(*MODEL_TABLE_COLUMNS)))
    return table.select(*MODEL_TABLE_COLUMNS)


# Summaries over the cleaned ledger.

def weekly_open_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.weekly_open_items(invoices(spark, base_dir))


def monthly_payment_category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.monthly_category_summary(labelled_receivables(spark, base_dir))


def segment_payment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.segment_payment_summary(labelled_receivables(spark, base_dir),
                                             read_customer_accounts(spark, base_dir))


def customer_payment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.customer_payment_profile(labelled_receivables(spark, base_dir),
                                              read_customer_accounts(spark, base_dir))


def exposure_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open amounts per customer and Monday, bucketed by days overdue."""
    return summaries.exposure_aging(invoices(spark, base_dir))


def dunning_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lateness per dunning level of the cleaned invoice lines of ``ledger_c``,
    the shard that records reminder levels."""
    raw = read_shard(spark, table_path(base_dir, "ledger_c"), "ledger_c", extra=("DunningLevel",))
    return summaries.dunning_effect(cleaning.clean_invoices(raw, carry=("DunningLevel",)))
