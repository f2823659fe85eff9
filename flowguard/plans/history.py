"""Reports and jobs over the stored metrics: JSON rendering, the latest
counts per file, a merge of fresh counts as a new epoch, the add / retract
changelog and count regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard import tables
from flowguard.operators import changelog as CL
from flowguard.operators import metrics as M
from flowguard.plans.flows import records_by_file
from flowguard.session import fresh_location, use_utc
from flowguard.sinks.tables import read_table, write_table


def history(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.load(spark, folder, "metric_history")


def metrics_to_json(spark: SparkSession, folder: str) -> DataFrame:
    return M.metrics_to_json(history(spark, folder), keep=["epoch_id"])


def latest_metrics_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return M.latest_metrics_per_file(history(spark, folder))


def metric_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return CL.metric_changelog(history(spark, folder))


def metric_count_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return CL.metric_count_regressions(history(spark, folder))


def upsert_metrics(stored: DataFrame, counts: DataFrame, location: str,
                   epoch_id: int | None = None) -> str:
    """Merge fresh per-file ``counts`` into the ``stored`` metrics and write the
    merged table at ``location``, replacing what is there.

    ``epoch_id`` names the run: merging the same counts again under the same
    epoch, also into the merged table itself, changes nothing.  By default it is
    one past the largest stored epoch, a one-row aggregate joined in.
    """
    if epoch_id is None:
        following = F.coalesce(F.max("epoch_id") + 1, F.lit(0))
        counts = counts.crossJoin(stored.agg(following.alias("_epoch")))
    epoch = F.col("_epoch") if epoch_id is None else epoch_id
    return write_table(M.merge_metrics(stored, counts, epoch), location, mode="overwrite")


def metrics_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored metrics after merging in the counts of all flow records."""
    counts = M.compliance_counts(records_by_file(spark, folder))
    location = upsert_metrics(history(spark, folder), counts,
                              fresh_location(spark, "metrics-current"))
    return read_table(spark, location).drop("timestamp")
