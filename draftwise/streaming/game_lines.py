"""Structured Streaming jobs over the game-line feed.

Every job reads game lines with ``readStream`` (Parquet files as they land),
keeps its progress in a checkpoint folder and writes with exactly-once
semantics, so a restart after a stop neither loses nor repeats rows.

Stateful results are written as a change log: each micro-batch appends the
rows it updated under ``log/batch=<id>/attempt=<uuid>``. Every ``FOLD_EVERY``
batches the log so far is folded into one state, and readers merge the newest
state with the batches after it. A replayed batch writes the same rows again
under its batch id, so replays are harmless; a failed write leaves no visible
files, because Spark commits files only when the job succeeds.

A job keeps its state in one folder per input, so calling it again goes on
with what has arrived since. If a file that it has read is gone or was
replaced, it starts anew. Set ``draftwise.workspace`` to keep that folder beyond
the application.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from draftwise.operators.reshape import first_row_by, sum_exprs
from draftwise.plans.game_lines import DAY_MICROS, LINE_KEY, dealt_by, delivery_delay_micros, resolve_current_lines
from draftwise.session import workspace
from draftwise.sources import store, tables
from draftwise.sources.tables import FRACTIONAL_STATS, GAME_LINE_COLUMNS, STAT_COLUMNS


def stream_source_path(spark: SparkSession, source: str) -> str:
    """A path the file stream source accepts.

    The source watches a folder or a glob; a single file is turned into a
    glob that matches only that file (its last character as a one-character
    class).
    """
    if any(ch in source for ch in "*?[{") or not store.is_file(spark, source):
        return source
    return f"{source[:-1]}[{source[-1]}]"


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Game lines as a stream from a Parquet file, folder or glob, with the table's schema."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return tables.normalize_game_lines(reader.parquet(stream_source_path(spark, source)))


FOLD_EVERY = 20
Fold = Callable[[DataFrame], DataFrame]


def append_to_log(target: str, fold: Fold) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that logs each micro-batch and now and then folds the log into one state."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_new(batch, f"{target}/log/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}")
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            state = fold(read_changes(batch.sparkSession, target)).withColumn("batch", F.lit(batch_id))
            store.write_new(state, f"{target}/folded/{batch_id:012d}-{uuid.uuid4().hex[:12]}")
    return write


def read_changes(spark: SparkSession, target: str) -> DataFrame:
    """The newest folded state, if any, and all batches after it, with their ``batch``."""
    log = spark.read.parquet(f"{target}/log").drop("attempt")
    states = [name for name in store.list_children(spark, f"{target}/folded") if store.is_committed(spark, f"{target}/folded/{name}")]
    if not states:
        return log
    later = log.where(F.col("batch") > int(states[-1].split("-")[0]))
    return spark.read.parquet(f"{target}/folded/{states[-1]}").unionByName(later)


def latest_by(keys: list[str], columns: list[str]) -> Fold:
    """Folds changes into the latest row per key (largest batch id wins)."""
    return lambda changes: first_row_by(changes, keys, [F.col("batch")], columns, largest=True).select(*keys, *columns)


def current_lines(changes: DataFrame) -> DataFrame:
    """Folds changes into the latest version of each line."""
    return resolve_current_lines(changes.select(*GAME_LINE_COLUMNS)).select(*GAME_LINE_COLUMNS)


def _state_root(spark: SparkSession, data_dir: str, job: str) -> str:
    return workspace(spark, "streams", job, store.input_id(spark, tables.table_path(data_dir, "game_stats")))


def _note_files(spark: SparkSession, source: str, state: str) -> None:
    store.replace_table(store.files_under(spark, source), f"{state}/files")


def continued_state(spark: SparkSession, source: str, root: str) -> str:
    """The newest state under ``root`` if all files that it has read are still as they were, else a new one.

    A stream never reads a path twice, so it would miss a replaced file and keep what a removed one gave.
    """
    states = [name for name in store.list_children(spark, root) if name.startswith("state-")]
    state = f"{root}/{states[-1]}" if states else None
    # A state without a list of files was stopped before it read any.
    if state and store.current_snapshot(spark, f"{state}/files"):
        changed = store.read_table(spark, f"{state}/files").join(store.files_under(spark, source), ["path", "length", "modificationTime"], "left_anti")
        state = None if not changed.isEmpty() else state
    state = state or f"{root}/state-{len(states):06d}"
    _note_files(spark, source, state)
    return state


def _run(query: StreamingQuery, spark: SparkSession, source: str, state: str) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    # Files may have come in while it ran.
    _note_files(spark, source, state)


def season_totals_stream(lines: DataFrame, late_days: int = 30) -> DataFrame:
    """Per (player_code, year): counted lines and statistic sums, ignoring lines delivered late."""
    on_time = lines.where(delivery_delay_micros() <= late_days * DAY_MICROS)
    return on_time.groupBy("player_code", "year").agg(F.count(F.lit(1)).alias("lines"),
                                                      *sum_exprs(STAT_COLUMNS, FRACTIONAL_STATS))


SEASON_TOTAL_COLUMNS = ["lines", *STAT_COLUMNS]


def run_season_totals(spark: SparkSession, source: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-player season totals from the stream; each micro-batch logs the totals it changed."""
    state = continued_state(spark, source, root)
    checkpoint, target = f"{state}/checkpoint", f"{state}/table"
    totals = season_totals_stream(line_stream(spark, source, max_files_per_trigger))
    latest = latest_by(["player_code", "year"], SEASON_TOTAL_COLUMNS)
    query = (totals.writeStream.outputMode("update").foreachBatch(append_to_log(target, latest))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query, spark, source, state)
    return latest(read_changes(spark, target))


def stream_season_totals_late_cutoff(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streamed per-player season totals that ignore lines delivered more than thirty days after the game."""
    root = root or _state_root(spark, data_dir, "season_totals")
    return run_season_totals(spark, tables.table_path(data_dir, "game_stats"), root)


def append_new_lines(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that appends the distinct lines of a micro-batch that ``target`` doesn't have yet.

    A batch that comes again after a stop finds its lines stored and adds nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = store.committed_under(spark, f"{target}/batch=*/attempt=*")
        if any(f"/batch={batch_id}/" in path for path in stored):
            return
        new = dealt_by(batch, LINE_KEY).distinct()
        if stored:
            # Copies are equal in loaded_at, too, so most of the table needn't be read.
            first, last = batch.agg(F.min("loaded_at"), F.max("loaded_at")).first()
            near = F.col("loaded_at").between(first, last) | F.col("loaded_at").isNull()
            new = new.subtract(spark.read.parquet(*stored).where(near).select(*new.columns))
        store.write_new(new, f"{target}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}")
    return write


def run_line_dedup(spark: SparkSession, source: str, root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop repeated deliveries of identical lines; new distinct lines are appended to the clean table.

    Identical copies may arrive at any distance from each other. So each
    micro-batch is compared with the clean table itself, which can grow on disk,
    and no state of all lines is held in memory.
    """
    state = continued_state(spark, source, root)
    checkpoint, target = f"{state}/checkpoint", f"{state}/table"
    query = (line_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(append_new_lines(target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query, spark, source, state)
    return spark.read.parquet(*store.committed_under(spark, f"{target}/batch=*/attempt=*")).select(*GAME_LINE_COLUMNS)


def stream_game_line_dedup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream game lines into a clean table without repeated deliveries of identical lines."""
    root = root or _state_root(spark, data_dir, "distinct_lines")
    return run_line_dedup(spark, tables.table_path(data_dir, "game_stats"), root)


def run_current_upsert(spark: SparkSession, source: str, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge each micro-batch's latest line versions into the current-lines table.

    A batch is first resolved on its own, then logged; the version rule
    (latest delivery wins, equal deliveries take the largest values) is
    associative, so resolving the log gives the same table whatever the
    batch boundaries, replays or restarts.
    """
    state = continued_state(spark, source, root)
    checkpoint, target = f"{state}/checkpoint", f"{state}/table"

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_to_log(target, current_lines)(resolve_current_lines(batch), batch_id)

    query = (line_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query, spark, source, state)
    return current_lines(read_changes(spark, target))


def stream_current_line_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert streamed game lines into a table holding the latest version of each player's line per game."""
    root = root or _state_root(spark, data_dir, "current_lines")
    return run_current_upsert(spark, tables.table_path(data_dir, "game_stats"), root)


def run_weekly_counts(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                      watermark: str | None = None) -> DataFrame:
    """Lines and distinct players per 7-day delivery window (windows aligned to 1970-01-01 00:00).

    The stateful step counts lines per (window, player); distinct players are
    then the number of player rows per window in the merged log. With a
    ``watermark`` (e.g. ``"14 days"``) state for closed windows is dropped and
    lines later than the watermark are ignored.
    """
    state = continued_state(spark, source, root)
    checkpoint, target = f"{state}/checkpoint", f"{state}/table"
    lines = line_stream(spark, source, max_files_per_trigger)
    if watermark:
        lines = lines.withWatermark("loaded_at", watermark)
    per_player = (lines.groupBy(F.window("loaded_at", "7 days").start.alias("window_start"), "player_code")
                  .agg(F.count(F.lit(1)).alias("lines")))
    latest = latest_by(["window_start", "player_code"], ["lines"])
    query = (per_player.writeStream.outputMode("update").foreachBatch(append_to_log(target, latest))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query, spark, source, state)
    return latest(read_changes(spark, target)).groupBy("window_start").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("players"))


def stream_weekly_line_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Game lines and distinct players per seven-day delivery window, from the stream."""
    root = root or _state_root(spark, data_dir, "weekly_counts")
    return run_weekly_counts(spark, tables.table_path(data_dir, "game_stats"), root)


STREAM_SEASON_TOTALS_LATE_CUTOFF_SQL = (
    "WITH c AS (SELECT * FROM game_stats WHERE epoch_us(loaded_at) - epoch_us(strptime(lpad(CAST(game_code % "
    f"100000000 AS VARCHAR), 8, '0'), '%Y%m%d')) <= 30 * {DAY_MICROS}) "
    "SELECT player_code, year, count(*) AS lines, "
    + ", ".join(f"coalesce(sum({c}), 0){'::DOUBLE' if c in FRACTIONAL_STATS else '::BIGINT'} AS {c}"
                for c in STAT_COLUMNS)
    + " FROM c GROUP BY player_code, year")

STREAM_GAME_LINE_DEDUP_SQL = f"SELECT DISTINCT {', '.join(GAME_LINE_COLUMNS)} FROM game_stats"

STREAM_WEEKLY_LINE_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(loaded_at) / 604800) * 604800)::TIMESTAMP AS window_start,
       count(*) AS lines, count(DISTINCT player_code) AS players
FROM game_stats GROUP BY 1
"""
