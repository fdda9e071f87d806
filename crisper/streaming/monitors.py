"""Feed health monitoring: late files, resent files and store reporting gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisper.operators.columns import union_tables
from crisper.sources.store import Store
from crisper.streaming.feed import feed_rows
from crisper.streaming.runner import TriggerConfig, consume_feed

REPORT_ARRIVALS = "report_arrivals"
LATE_REPORTS = "late_reports"
STORE_ACTIVITY = "store_activity"
STORE_REPORTING_GAPS = "store_silences"

# Each daily file is due the following day.
NORMAL_DELAY_DAYS = 1
REPORTING_GAP_HOURS = 48


def stream_late_chunks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain counts of total, late and resent store reports per business day."""
    store = Store(spark, store_dir)

    def aggregate_arrivals(df: DataFrame) -> DataFrame:
        return df.groupBy("store_id", "day").agg(
            F.min("arrived_at").alias("arrived_at"),
            F.min("first_message").alias("first_message"),
            F.max("last_message").alias("last_message"),
        )

    def process_batch(messages: DataFrame, _: int) -> None:
        batch_arrivals = feed_rows(messages).select(
            "store_id",
            "day",
            F.col("enqueued_at").alias("arrived_at"),
            F.col("message_id").alias("first_message"),
            F.col("message_id").alias("last_message"),
        )
        affected_days = store.merge(
            REPORT_ARRIVALS,
            aggregate_arrivals(batch_arrivals),
            "day",
            aggregate_arrivals,
        )
        arrivals = store.read_partitions(REPORT_ARRIVALS, "day", affected_days)
        store.replace_partitions(
            LATE_REPORTS, _summarize_late_reports(arrivals), "day", affected_days
        )

    consume_feed(store, "arrivals", data_dir, process_batch, pace)
    return store.read(LATE_REPORTS)


def stream_silent_stores(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a table of store reporting gaps longer than 48 hours.

    Such a gap cannot fit within one day, so only each store's first and last timestamps per day are kept.
    """
    store = Store(spark, store_dir)

    def aggregate_daily_activity(df: DataFrame) -> DataFrame:
        return df.groupBy("store_id", "heard_on").agg(
            F.min("first_heard").alias("first_heard"),
            F.max("last_heard").alias("last_heard"),
        )

    def process_batch(messages: DataFrame, _: int) -> None:
        # Rows with a null store_id track the feed's current time, which invalid messages also advance.
        activity = union_tables(
            feed_rows(messages).select("store_id", "enqueued_at"),
            messages.select("enqueued_at"),
        ).select(
            "store_id",
            F.col("enqueued_at").cast("date").alias("heard_on"),
            F.col("enqueued_at").alias("first_heard"),
            F.col("enqueued_at").alias("last_heard"),
        )
        store.merge(
            STORE_ACTIVITY,
            aggregate_daily_activity(activity),
            "heard_on",
            aggregate_daily_activity,
        )
        store.write(
            STORE_REPORTING_GAPS, _find_reporting_gaps(store.read(STORE_ACTIVITY))
        )

    consume_feed(store, "activity", data_dir, process_batch, pace)
    return store.read(STORE_REPORTING_GAPS)


def _summarize_late_reports(arrivals: DataFrame) -> DataFrame:
    delay_days = F.datediff(F.col("arrived_at").cast("date"), "day")
    return arrivals.groupBy("day").agg(
        F.count("*").alias("reports"),
        F.count_if(delay_days > NORMAL_DELAY_DAYS).alias("late_reports"),
        F.count_if(F.col("first_message") < F.col("last_message")).alias(
            "resent_reports"
        ),
        F.max(delay_days).alias("max_delay_days"),
    )


def _find_reporting_gaps(activity: DataFrame) -> DataFrame:
    latest_feed_time = activity.agg(F.max("last_heard")).scalar()
    next_report_time = F.lead("first_heard").over(
        Window.partitionBy("store_id").orderBy("heard_on")
    )
    return (
        activity.dropna(subset="store_id")
        .withColumn("heard_again", next_report_time)
        .withColumn(
            "stretch", F.coalesce("heard_again", latest_feed_time) - F.col("last_heard")
        )
        .filter(F.col("stretch") > F.make_dt_interval(hours=F.lit(REPORTING_GAP_HOURS)))
        .select(
            "store_id",
            "last_heard",
            "heard_again",
            F.floor(F.col("stretch").cast("bigint") / 3600).alias("silent_hours"),
        )
    )
