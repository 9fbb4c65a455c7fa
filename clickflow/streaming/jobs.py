"""Structured Streaming jobs over raw log lines arriving as files.

Every job reads a landing folder of line files (``src_file, line_no, value``)
with an explicit schema and keeps its progress in a checkpoint folder, so it
can be stopped and restarted at any time: the file source records which files
each epoch took before running it, and a restarted job replays an unfinished
epoch with exactly the same files.

Outputs are idempotent per epoch, which turns Spark's at-least-once
``foreachBatch`` into exactly-once results:

* appended tables (typed actions, quarantine) write epoch ``e`` as version
  ``e + 1`` of a :class:`VersionedTable` and commit it;
* running aggregates live in Spark's state store (restartable) and the full
  current result is published after each epoch as a committed version;
* matching lines go to the file sink, whose own log makes it exactly-once.

Hop counts need each session's whole order, which a late line can change. That
job keeps the actions of each session in Spark's state store, cut into
10-minute slices, and once more the first and last actions of the slices, which
link one slice to the next. An epoch touches only the slices that it has lines
for. Each action is kept with the time of its epoch, so a touched slice shows
its hops before and after, and the difference is folded into a small committed
table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.validation import is_ascii_digits
from clickflow.operators.ranking import top_n_per_group
from clickflow.plans.ads import HOUR_MS
from clickflow.plans.categories import category_counts
from clickflow.plans.conversion import DEFAULT_PATH, session_slice, wanted_hops
from clickflow.plans.service_log import search_lines, word_count
from clickflow.sources.actions import ACTION_SCHEMA, QUARANTINE_SCHEMA, parse_action_lines
from clickflow.sources.ads import valid_ad_clicks
from clickflow.sources.lines import LINE_SCHEMA, number_text_lines, text_with_positions
from clickflow.sources.versioned import VersionedTable

CATEGORY_COUNTS_SCHEMA = T.StructType(
    [T.StructField("category_id", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("click_count", "order_count", "pay_count")]
)
TOP_ADS_SCHEMA = T.StructType(
    [
        T.StructField("province", T.StringType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("click_count", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("province", T.StringType()),
        T.StructField("hour_start_ms", T.LongType()),
        T.StructField("click_count", T.LongType()),
    ]
)
WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
HOP_SCHEMA = T.StructType(
    [
        T.StructField("from_page", T.LongType()),
        T.StructField("to_page", T.LongType()),
        T.StructField("hop_count", T.LongType()),
    ]
)


def read_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New line files of ``landing_dir`` as a stream, with the fixed line schema."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _snapshot_query(
    stream: DataFrame,
    out: VersionedTable,
    checkpoint_dir: str,
    available_now: bool,
    interval: str,
    shape=None,
) -> StreamingQuery:
    """Keep ``stream`` (an aggregate) in state; publish the full result after each epoch."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        out.write(shape(batch) if shape else batch, epoch_id + 1)

    writer = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, interval).start()


# --- typed actions ---------------------------------------------------------------


def actions_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """The versioned table of typed actions and quarantined lines written by the loaders."""
    return VersionedTable(spark, out_dir, {"rows": ACTION_SCHEMA, "quarantine": QUARANTINE_SCHEMA})


def _append_actions(table: VersionedTable, lines: DataFrame, version: int) -> None:
    """Write typed actions and quarantined lines as ``version``. Each is a pass of its own, so no batch has to be held."""
    parsed = parse_action_lines(lines)
    table.write(
        {
            "rows": parsed.where(F.col("reason").isNull()).select(*ACTION_SCHEMA.fieldNames()),
            "quarantine": parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames()),
        },
        version,
    )


def start_action_loader(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Validate and type arriving visit-log lines; append actions and quarantined lines."""
    table = actions_table(spark, out_dir)

    def load(batch: DataFrame, epoch_id: int) -> None:
        _append_actions(table, batch, epoch_id + 1)

    writer = (
        read_line_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, interval).start()


def start_text_action_loader(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """As :func:`start_action_loader`, for raw text log files landing in ``landing_dir``.

    Each epoch numbers the lines of its new files (files arrive whole, so
    numbering inside the epoch is exact) and then types and quarantines them.
    """
    table = actions_table(spark, out_dir)
    raw = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        raw = raw.option("maxFilesPerTrigger", int(max_files_per_trigger))
    positioned = text_with_positions(raw.text(landing_dir))

    def load(batch: DataFrame, epoch_id: int) -> None:
        _append_actions(table, number_text_lines(batch), epoch_id + 1)

    writer = positioned.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def read_loaded_actions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All typed actions committed by a loader so far."""
    return actions_table(spark, out_dir).read_appended("rows")


def read_loaded_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """All quarantined lines committed by a loader so far."""
    return actions_table(spark, out_dir).read_appended("quarantine")


# --- running aggregates ------------------------------------------------------------


def start_category_counts(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, interval: str = "10 seconds",
) -> StreamingQuery:
    """Running category counts in state; the full table is published after each epoch."""
    lines = read_line_stream(spark, landing_dir, max_files_per_trigger)
    actions = parse_action_lines(lines).where(F.col("reason").isNull())
    out = VersionedTable(spark, out_dir, CATEGORY_COUNTS_SCHEMA)
    return _snapshot_query(category_counts(actions), out, checkpoint_dir, available_now, interval)


def start_top_ads_per_province(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, k: int = 3,
    max_files_per_trigger: int | None = None, available_now: bool = True, interval: str = "10 seconds",
) -> StreamingQuery:
    """Counts per (province, ad) in state; the top k per province is published per epoch."""
    clicks = valid_ad_clicks(read_line_stream(spark, landing_dir, max_files_per_trigger))
    counts = clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    out = VersionedTable(spark, out_dir, TOP_ADS_SCHEMA)

    def rank(batch: DataFrame) -> DataFrame:
        ranked = top_n_per_group(batch, ["province"], [F.desc("click_count"), F.asc("ad_id")], k)
        return ranked.select("province", "ad_id", "click_count", "rank")

    return _snapshot_query(counts, out, checkpoint_dir, available_now, interval, rank)


def start_hourly_ad_clicks(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, interval: str = "10 seconds",
) -> StreamingQuery:
    """Clicks per province and hour of ``ts``; late lines update their own (earlier) hour.

    No watermark is set, so no late line is ever dropped; state holds one row
    per (province, hour).
    """
    clicks = valid_ad_clicks(read_line_stream(spark, landing_dir, max_files_per_trigger))
    ts = F.when(is_ascii_digits(F.col("ts")), F.col("ts").try_cast("long"))
    hourly = (
        clicks.select("province", (ts - ts % F.lit(HOUR_MS)).alias("hour_start_ms"))
        .where(F.col("hour_start_ms").isNotNull())
        .groupBy("province", "hour_start_ms")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    out = VersionedTable(spark, out_dir, HOURLY_SCHEMA)
    return _snapshot_query(hourly, out, checkpoint_dir, available_now, interval)


def start_word_count(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, interval: str = "10 seconds",
) -> StreamingQuery:
    """Running word counts in state; the full table is published after each epoch."""
    lines = read_line_stream(spark, landing_dir, max_files_per_trigger)
    out = VersionedTable(spark, out_dir, WORD_COUNT_SCHEMA)
    return _snapshot_query(word_count(lines), out, checkpoint_dir, available_now, interval)


def read_published(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """The latest published result of a running aggregate."""
    return VersionedTable(spark, out_dir, schema).read()


# --- matching lines -------------------------------------------------------------------


def start_warn_lines(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, query: str = "WARN",
    max_files_per_trigger: int | None = None, available_now: bool = True, interval: str = "10 seconds",
) -> StreamingQuery:
    """Append every arriving line containing ``query`` to a Parquet folder (exactly once)."""
    matches = search_lines(read_line_stream(spark, landing_dir, max_files_per_trigger), query)
    writer = (
        matches.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def read_warn_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The matching lines written so far by the file sink."""
    return spark.read.schema(LINE_SCHEMA).parquet(out_dir)


# --- page hops with late lines ----------------------------------------------------------

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Neighbouring lines of a log file that go to the same task.
DEALT_LINES = 10_000


def with_slice_ends(steps: DataFrame) -> DataFrame:
    """``steps`` (session_id, slice, action_time, page_id) and the ends of each slice again, with a null slice.

    The ends are the first and last action of a session's slice among the rows that a task handles
    together. No shuffle, so it can stand before the stateful part of a stream.
    """
    names = ["session_id", "slice", "action_time", "page_id"]

    def add_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns, names=names)
            if batch.num_rows:
                rows = batch.take(pc.sort_indices(batch, sort_keys=[(name, "ascending") for name in names]))
                starts = pc.or_(*[pc.not_equal(key[1:], key[:-1]) for key in rows.columns[:2]]).to_pylist()
                ends = rows.filter(pa.array([a or b for a, b in zip([True, *starts], [*starts, True], strict=True)]))
                session, _, *action = ends.columns
                yield pa.RecordBatch.from_arrays([session, pa.nulls(len(session), pa.string()), *action], names=names)

    return steps.select(*names).mapInArrow(
        add_ends, "session_id string, slice string, action_time string, page_id long"
    )


def _hops(actions: Column, slice_is_null: Column) -> Column:
    """(from_page, to_page) of neighbours in sorted ``actions``: those inside a slice, or between slices if it is null."""

    def hop(a: Column, b: Column) -> Column:
        apart = session_slice(a["action_time"]) != session_slice(b["action_time"])
        return F.when(apart == slice_is_null, F.struct(a["page_id"].alias("from_page"), b["page_id"].alias("to_page")))

    # the last action has no neighbour, and its hop is null
    return F.zip_with(actions, F.slice(actions, F.lit(2), F.greatest(F.size(actions), F.lit(1))), hop)


def start_page_hop_counts(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    path: Sequence[int] = DEFAULT_PATH,
    max_files_per_trigger: int | None = None, available_now: bool = True, interval: str = "10 seconds",
) -> StreamingQuery:
    """Hop counts along ``path`` kept exact as late and out-of-order lines arrive.

    Needs the RocksDB state store provider
    (``spark.sql.streaming.stateStore.providerClass``), which keeps the slices
    of all sessions on disk instead of in memory.
    """
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass", "")
    if provider != ROCKSDB_PROVIDER:
        raise RuntimeError(f"set spark.sql.streaming.stateStore.providerClass to {ROCKSDB_PROVIDER}")
    published = VersionedTable(spark, out_dir, HOP_SCHEMA)
    # a few large files are dealt to all tasks, and neighbouring lines stay together, so slices have few ends
    lines = read_line_stream(spark, landing_dir, max_files_per_trigger).repartition(
        "src_file", F.floor(F.col("line_no") / DEALT_LINES)
    )
    steps = (
        parse_action_lines(lines)
        .where(F.col("reason").isNull())
        .select("session_id", session_slice().alias("slice"), "action_time", "page_id")
    )
    # in a stream, the current time is that of the epoch, also when the epoch is replayed
    touched = (
        with_slice_ends(steps)
        .withColumn("arrived", F.current_timestamp())
        .groupBy("session_id", "slice")
        .agg(F.collect_list(F.struct("action_time", "page_id", "arrived")).alias("actions"))
        .select("slice", F.sort_array("actions").alias("actions"), F.current_timestamp().alias("now"))
    )

    def fold(batch: DataFrame, epoch_id: int) -> None:
        version = epoch_id + 1
        previous = published.read(published.latest_version(below=version))
        before = F.filter("actions", lambda action: action["arrived"] != F.col("now"))
        states = F.array(
            F.struct(F.lit(1).alias("sign"), F.col("actions").alias("actions")),
            F.struct(F.lit(-1).alias("sign"), before.alias("actions")),
        )
        changes = (
            batch.select("slice", F.explode(states).alias("state"))
            .select("state.sign", _hops(F.col("state.actions"), F.col("slice").isNull()).alias("hops"))
            .select("sign", F.explode("hops").alias("hop"))
            .select("hop.*", "sign")
            .join(F.broadcast(wanted_hops(spark, path)), ["from_page", "to_page"])
            .groupBy("from_page", "to_page")
            .agg(F.sum("sign").alias("hop_count"))
        )
        current = (
            previous.unionByName(changes)
            .groupBy("from_page", "to_page")
            .agg(F.sum("hop_count").alias("hop_count"))
            .where(F.col("hop_count") > 0)
        )
        published.write(current, version)

    writer = touched.writeStream.outputMode("update").foreachBatch(fold).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def read_page_hop_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest published hop counts."""
    return VersionedTable(spark, out_dir, HOP_SCHEMA).read()
