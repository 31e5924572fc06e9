"""Claim volumes per facility and member, updated incrementally from the stream of save events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id, window
from pyspark.sql.streaming import StreamingQuery

from claimscope.detection.events import SAVE_VERSION_COLUMNS
from claimscope.operators.duplicates import get_latest_rows
from claimscope.operators.joins import GROUP_ROWS, join_group_stats, semi_join_on_key
from claimscope.operators.rolling import trailing_sum
from claimscope.sources.commit_log import Batch, CommitLog, latest_commit_wins
from claimscope.sources.scratch import materialize
from claimscope.streaming.feeds import deduplicate_stream, start_stream

DAY = "date_claimed"


class RollingCounts:
    """Persisted daily claim counts per key, with totals over a trailing window of `days` days."""

    def __init__(self, spark: SparkSession, path: str, key: str, days: int):
        self.key = key
        self.days = days
        self.total = f"claims_{days}d"
        schema = f"{key} bigint, {DAY} date, day_claims bigint, {self.total} bigint"
        merge_fn = latest_commit_wins(key, DAY)
        self.table = CommitLog(spark, path, schema, merge_fn, key=key, clustered=True)

    def add(self, deltas_df: DataFrame, batch: Batch) -> None:
        """Apply (key, day, `change`) deltas idempotently, upserting only the counts that change."""
        daily_df = (
            deltas_df.dropna()
            .groupBy(self.key, DAY)
            .agg(F.sum("change").alias("change"))
        )
        daily_df = materialize(daily_df, "changes")
        existing_df = self.table.read(
            lambda df: semi_join_on_key(df, daily_df, self.key)
        )

        # The aggregation and window share one shuffle by key. The date range bounds rows per key.
        updated_df = (
            existing_df.unionByName(daily_df, allowMissingColumns=True)
            .repartition(self.key)
            .groupBy(self.key, DAY)
            .agg(
                expr("sum(coalesce(change, day_claims)) AS day_claims"),
                F.sum("change").alias("change"),
                F.max(self.total).alias("old_total"),
            )
            .withColumn(
                self.total, trailing_sum("day_claims", self.key, DAY, self.days)
            )
            .filter(f"change != 0 OR {self.total} != old_total")
        )
        self.table.append(updated_df.drop("change", "old_total"), batch)

    def read(self) -> DataFrame:
        """Return the current counts for days with at least one claim."""
        return self.table.read().filter("day_claims > 0")


class FacilityVolume:
    """Distinct claim counts per facility, by filing date and over a rolling window.

    A claim counts once for every (facility, date) pair it has had. Late events are never dropped,
    so each (facility, date, claim) key stays in the state store indefinitely.
    """

    def __init__(self, spark: SparkSession, path: str, days: int = 30):
        self.path = path
        self.counts = RollingCounts(spark, path, "facility_id", days)

    def start(self, saves_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that updates the counts from a stream of save events."""
        dedup_keys = ["facility_id", DAY, "claim_id"]
        new_claims_df = deduplicate_stream(
            saves_df.select(*dedup_keys).dropna(), dedup_keys
        )
        deltas_df = new_claims_df.select("facility_id", DAY, lit(1).alias("change"))
        return start_stream(
            deltas_df, self.counts.add, f"{self.path}/_checkpoint", every
        )

    def read(self) -> DataFrame:
        """Return one row per facility and filing date."""
        return self.counts.read()


class MemberFrequency:
    """For each claim, the member's claim count in the rolling window ending on its filing date.

    Only a claim's latest save counts, so a correction can reassign it to another member or date.
    Claims and daily counts are stored separately and joined on read, so a new claim for a
    high-volume member rewrites at most `days` counts rather than all of that member's claims.
    """

    SCHEMA = f"claim_id bigint, insuree_id bigint, {DAY} date, saved_at timestamp, save_id bigint"

    def __init__(self, spark: SparkSession, path: str, days: int = 90):
        self.path = path
        self.claims = CommitLog(
            spark,
            f"{path}/claims",
            self.SCHEMA,
            self._newest,
            key="claim_id",
            clustered=True,
        )
        self.counts = RollingCounts(spark, f"{path}/counts", "insuree_id", days)

    @staticmethod
    def _newest(saves_df: DataFrame) -> DataFrame:
        return get_latest_rows(saves_df, ["claim_id"], SAVE_VERSION_COLUMNS)

    def start(self, saves_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that updates the claims and counts tables from a stream of save events."""
        projected_df = saves_df.select(
            "claim_id", "insuree_id", DAY, *SAVE_VERSION_COLUMNS
        )
        return start_stream(
            projected_df, self._write_batch, f"{self.path}/_checkpoint", every
        )

    def _write_batch(self, saves_df: DataFrame, batch: Batch) -> None:
        incoming_df = materialize(self._newest(saves_df), "saves")
        existing_df = self.claims.read(
            lambda df: semi_join_on_key(df, incoming_df, "claim_id")
        )

        count_key = f"struct(insuree_id, {DAY})"
        version = f"struct({', '.join(SAVE_VERSION_COLUMNS)})"
        deltas_df = (
            existing_df.withColumn("is_stored", lit(True))
            .unionByName(incoming_df, allowMissingColumns=True)
            .groupBy("claim_id")
            .agg(
                expr(f"max({count_key}) FILTER (WHERE is_stored) AS old"),
                expr(f"max_by({count_key}, {version}) AS new"),
            )
            .selectExpr("stack(2, old, -1, new, 1) AS (place, change)")
        )
        # Write counts first: the deltas depend on the state of the claims table before this batch.
        self.counts.add(deltas_df.select("place.*", "change"), batch)
        self.claims.append(incoming_df, batch)

    def read(self) -> DataFrame:
        """Return one row per claim, with a null count if its member or filing date is missing."""
        claims_df = self.claims.read().drop(*SAVE_VERSION_COLUMNS)
        counts_df = self.counts.read().withColumnRenamed("day_claims", GROUP_ROWS)
        return join_group_stats(claims_df, counts_df, ["insuree_id", DAY])


def claim_volume_stream(
    saves_df: DataFrame,
    key: str = "facility_id",
    days: int = 7,
    lateness: str = "2 days",
) -> DataFrame:
    """Count distinct saves per key in sliding windows of `days` days starting each UTC midnight.

    `lateness` is the watermark delay: events further behind the latest one may be dropped. In
    exchange, state is evicted as windows close, so the query can run on an unbounded stream.
    """
    dedup_keys = ["save_id", "saved_at"]
    # Deduplicate within each input partition first, so heavily duplicated events do not cause skew.
    return (
        saves_df.select(key, *dedup_keys, spark_partition_id().alias("salt"))
        .dropna()
        .withWatermark("saved_at", lateness)
        .dropDuplicates([*dedup_keys, "salt"])
        .dropDuplicates(dedup_keys)
        .groupBy(key, window("saved_at", f"{days} days", "1 day"))
        .count()
        .selectExpr(
            key,
            "window.start AS window_start",
            "window.end AS window_end",
            "count AS save_count",
        )
    )


class FacilityActivity:
    """Persisted output of `claim_volume_stream`, including windows that are still open."""

    SCHEMA = "facility_id bigint, window_start timestamp, window_end timestamp, save_count bigint"

    def __init__(
        self, spark: SparkSession, path: str, days: int = 7, lateness: str = "2 days"
    ):
        self.days, self.lateness = days, lateness
        merge_fn = latest_commit_wins("facility_id", "window_start")
        self.table = CommitLog(spark, path, self.SCHEMA, merge_fn, key="window_start")

    def start(self, saves_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that upserts windowed counts from a stream of save events."""
        counts_df = claim_volume_stream(
            saves_df, "facility_id", self.days, self.lateness
        )
        return start_stream(
            counts_df, self.table.append, f"{self.table.path}/_checkpoint", every
        )

    def read(self) -> DataFrame:
        """Return one row per facility and window."""
        return self.table.read()
