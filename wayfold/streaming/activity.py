"""Event-time aggregations of editing activity, including arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    floor,
    lit,
    struct,
    substring,
    timestamp_seconds,
    translate,
)

from wayfold.functions.parsing import format_edit_time, parse_edit_time, parse_integer
from wayfold.operators.unions import union_all
from wayfold.schemas import BIGINT, TEXT, build_schema
from wayfold.sources.key_ranges import AffectedRanges
from wayfold.sources.versions import ParquetTable, commit
from wayfold.streaming.job import CurrentStateTable, StreamJob
from wayfold.workspace import materialize

_HOUR_COUNTS_SCHEMA = build_schema(
    hour=TEXT, kind=TEXT, deliveries=BIGINT, edits=BIGINT, late=BIGINT
)
_SESSION_SCHEMA = build_schema(
    uid=BIGINT, first=BIGINT, last=BIGINT, deliveries=BIGINT, nodes=BIGINT
)


class HourlyEdits(StreamJob):
    """Counts deliveries, distinct edits and late arrivals per UTC hour and element kind.

    A single streaming aggregation tracks hourly totals and the first and last batch containing
    each edit. Unlike `dropDuplicates`, it pre-aggregates before the shuffle, so a burst of
    duplicate deliveries does not skew a single task.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, late_after_seconds: int = 3600
    ):
        super().__init__(spark, output_dir)
        self.late_after_seconds = late_after_seconds
        hour_key = translate("hour", "-T", "").cast(BIGINT)
        self.counts = CurrentStateTable(
            spark, f"{self.folder}/counts", _HOUR_COUNTS_SCHEMA, hour_key
        )

    def read(self) -> DataFrame:
        """Return the current counts. An edit is a distinct pair of raw id and version strings."""
        return self.counts.read()

    def prepare(self, source: DataFrame) -> DataFrame:
        late_threshold = timestamp_seconds(col("time") + self.late_after_seconds)
        edit_and_rollup_keys = array(struct("id", "version"), lit(None))
        return (
            source.withColumn("time", parse_edit_time(col("timestamp")))
            .dropna(subset=["id", "version", "time"])
            .withColumn("batch_time", current_timestamp())
            .withColumn("edit", explode(edit_and_rollup_keys))
            .groupBy(substring("timestamp", 1, 13).alias("hour"), "kind", "edit")
            .agg(
                count("*").alias("deliveries"),
                count_if(col("received_at") > late_threshold).alias("late"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_edits = (col("edit").isNotNull() & col("is_new")).cast(BIGINT)
        # Materializing also executes replayed batches, which is required to persist their state.
        totals = materialize(
            _aggregate_hourly_totals(batch_df.withColumn("edits", new_edits))
        )
        commit(*self.counts.updating(totals, _aggregate_hourly_totals, batch_id))


class EditingSessions(StreamJob):
    """Sessionizes each user's edits, splitting on inactivity gaps longer than `gap_seconds`.

    Each batch is pre-aggregated into gap-sized time buckets, so even the most active user has few
    rows. These are merged with the user's stored sessions, so a late edit can merge two sessions.

    The table is range-partitioned by session end time. A batch rewrites only the time ranges
    around its edits, regardless of how many users it contains; the longest session so far bounds
    how long after an edit its session can end.
    """

    def __init__(self, spark: SparkSession, output_dir: str, gap_seconds: int = 1800):
        super().__init__(spark, output_dir)
        self.gap_seconds = gap_seconds
        self.sessions = ParquetTable(spark, f"{self.folder}/sessions", _SESSION_SCHEMA)

    def read(self) -> DataFrame:
        """Return all sessions with their total (`deliveries`) and node (`nodes`) delivery counts."""
        return self.sessions.read().select(
            "uid",
            format_edit_time(col("first")).alias("first_edit"),
            format_edit_time(col("last")).alias("last_edit"),
            "deliveries",
            "nodes",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        uid = parse_integer(col("uid"))
        event_time = parse_edit_time(col("timestamp"))
        return source.select(
            uid.alias("uid"), event_time.alias("time"), "kind"
        ).dropna()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        progress = self.sessions.latest().progress
        if batch_id <= progress.get("batch", -1):
            return
        time_buckets = materialize(
            batch_df.groupBy(
                "uid", floor(col("time") / self.gap_seconds).alias("slot")
            ).agg(
                F.min("time").alias("first"),
                F.max("time").alias("last"),
                count("*").alias("deliveries"),
                count_if(col("kind") == "node").alias("nodes"),
            )
        )
        start = col("first")
        end = col("last")
        max_duration = progress.get("longest", 0)
        key_bounds = (start - self.gap_seconds, end + self.gap_seconds + max_duration)
        ranges = AffectedRanges(self.sessions, time_buckets, end, key_bounds)
        merged = self._merge(union_all([ranges.rows, time_buckets]))
        max_duration = max(max_duration, merged.agg(F.max(end - start)).first()[0] or 0)
        commit(ranges.replacing(merged, batch=batch_id, longest=max_duration))

    def _merge(self, intervals: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("uid").orderBy("first", "last")
        prev_max_end = F.max("last").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_pause", col("first") - prev_max_end > self.gap_seconds
            )
            .withColumn("session", count_if("after_pause").over(user_window))
            .groupBy("uid", "session")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("deliveries").alias("deliveries"),
                F.sum("nodes").alias("nodes"),
            )
        )


def _aggregate_hourly_totals(counts: DataFrame) -> DataFrame:
    """Aggregate counts by hour and kind.

    `deliveries` and `late` are monotonically increasing running totals; `edits` holds increments.
    """
    return counts.groupBy("hour", "kind").agg(
        F.max("deliveries").alias("deliveries"),
        F.sum("edits").alias("edits"),
        F.max("late").alias("late"),
    )
