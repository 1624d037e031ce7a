"""Structured Streaming jobs over the match-report and appearance feeds.

Every job runs ``foreachBatch`` over its feed and appends the batch's partial
result to a ``BatchTable`` keyed by the micro-batch id, so a batch replayed
after a restart is written at most once. The final tables are resolved from
the appended batches with order-independent rules (latest version per match,
sums per key), so rows are never dropped for arriving late and the result
does not depend on how the feed was cut into batches. Progress lives in the
query checkpoint; ``run`` starts from it after a stop.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.operators import matches as mt
from touchline.operators.joins import null_safe_join
from touchline.sources.lake import BatchTable, Lake
from touchline.sources.schemas import APPEARANCES, MATCH_REPORTS
from touchline.streaming.feeds import read_feed

STREAMED_MATCHES = "streams/match_versions"
STANDINGS = "streams/live_standings"
GOAL_TALLY = "streams/player_goal_tally"
LANDING_COUNTS = "streams/landing_counts"
DISTINCT_APPEARANCES = "streams/distinct_appearances"
COMPLETE_MATCHES = "streams/complete_matches"

STREAM_MATCH_COLUMNS = ["match_id", "stage", "home_team_name", "home_team_goals", "away_team_goals",
                        "away_team_name", "win_conditions", "loaded_at"]


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep deduplication state in RocksDB (on disk) unless the session chose a store.

    Seen-row state of a deduplicating stream grows with the distinct rows of
    the feed, since repeats must be dropped however late they arrive.
    """
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


# Committed micro-batches after which a batch table is compacted.
COMPACT_AFTER = 64


def own_table(lake: Lake, name: str, checkpoint: str) -> BatchTable:
    """The batch table of the query with this checkpoint: each checkpoint numbers its batches from 0, so no two can share one."""
    return BatchTable(lake, f"{name}/{hashlib.sha1(checkpoint.rstrip('/').encode()).hexdigest()[:16]}")


def compact_if_due(table: BatchTable, schema, resolve, after: int = COMPACT_AFTER) -> None:
    """Compact ``table`` once more than ``after`` batches are pending."""
    if table.pending() > after:
        table.compact(schema, resolve)


def run(stream: DataFrame, checkpoint: str, handler, mode: str = "append") -> None:
    """Run ``handler(batch_df, batch_id)`` over all input available now, then stop.

    A later call resumes from the checkpoint and takes only files that
    arrived since.
    """
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- latest version of every match ----------------------------------------------

def stream_current_matches(spark: SparkSession, feed: str, lake: Lake, checkpoint: str,
                           max_files: int | None = None, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Maintain the latest version of every match from the match-report feed."""
    versions = own_table(lake, STREAMED_MATCHES, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions.append(mt.current_match_reports(batch), batch_id)

    run(read_feed(spark, feed, "match_reports", max_files), checkpoint, handle)
    compact_if_due(versions, MATCH_REPORTS, mt.current_match_reports, compact_after)
    return mt.current_match_reports(versions.read(MATCH_REPORTS)).select(*STREAM_MATCH_COLUMNS)


# --- live group tables --------------------------------------------------------------

def stream_live_standings(spark: SparkSession, feed: str, lake: Lake, checkpoint: str,
                          max_files: int | None = None, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Group tables kept up to date from the match-report feed.

    Each batch adds its match versions; the standings of the editions it
    touches are then recomputed from the latest versions of those editions'
    matches and replace their previous rows.
    """
    versions = own_table(lake, STREAMED_MATCHES, checkpoint)
    keys = ["competition_id", "edition_year"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched_ids = batch.where(F.col("match_id").isNotNull()).select("match_id").distinct()
        before = versions.read(MATCH_REPORTS).join(touched_ids, "match_id", "left_semi").select(*keys)
        touched = batch.where(F.col("match_id").isNotNull()).select(*keys).unionByName(before).distinct()
        versions.append(mt.current_match_reports(batch), batch_id)
        stored = versions.read(MATCH_REPORTS)
        # Latest versions over all versions of the matches seen in the touched
        # editions, so a match moved away by a correction leaves its old group.
        ids = null_safe_join(stored, touched, keys, "left_semi").select("match_id").distinct()
        latest = mt.current_match_reports(stored.join(ids, "match_id", "left_semi"))
        fresh = mt.group_standings(null_safe_join(latest, touched, keys, "left_semi"))
        old = lake.read(STANDINGS) if lake.exists(STANDINGS) else None
        table = fresh if old is None else null_safe_join(old, touched, keys, "left_anti").unionByName(fresh)
        lake.write(table, STANDINGS)
        batch.unpersist()

    run(read_feed(spark, feed, "match_reports", max_files), checkpoint, handle)
    compact_if_due(versions, MATCH_REPORTS, mt.current_match_reports, compact_after)
    return lake.read(STANDINGS)


# --- goals per player and match -------------------------------------------------------

def _tally_schema():
    return "match_id bigint, team_initials string, player_name string, goals bigint, penalty_goals bigint"


def _sum_tallies(parts: DataFrame) -> DataFrame:
    return parts.groupBy("match_id", "team_initials", "player_name").agg(
        F.sum("goals").cast("long").alias("goals"), F.sum("penalty_goals").cast("long").alias("penalty_goals"))


def stream_player_goal_tally(spark: SparkSession, feed: str, lake: Lake, checkpoint: str,
                             max_files: int | None = None, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Goals per (match, team, player) from the appearance feed, repeats ignored.

    Repeated rows are dropped by streaming deduplication, whose seen-row state
    lives in the checkpoint; each batch appends its partial tallies.
    """
    use_disk_state(spark)
    tallies = own_table(lake, GOAL_TALLY, checkpoint)
    keyed = read_feed(spark, feed, "appearances", max_files).where(F.col("match_id").isNotNull()).dropDuplicates()

    def handle(batch: DataFrame, batch_id: int) -> None:
        t = F.col("token")
        tokens = batch.select("match_id", "team_initials", "player_name",
                              F.explode(fb.event_tokens(F.col("event"))).alias("token"))
        part = tokens.where(fb.is_goal(t)).groupBy("match_id", "team_initials", "player_name").agg(
            F.count(F.lit(1)).alias("goals"), F.sum(F.when(fb.is_penalty_goal(t), 1).otherwise(0)).cast("long")
            .alias("penalty_goals"))
        tallies.append(part, batch_id)

    run(keyed, checkpoint, handle)
    compact_if_due(tallies, _tally_schema(), _sum_tallies, compact_after)
    return _sum_tallies(tallies.read(_tally_schema())).where(F.col("goals") > 0)


# --- landing counts per hour ---------------------------------------------------------

_COUNT_PARTS = "source string, window_start timestamp_ntz, match_id bigint, row_count bigint"


def _sum_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("source", "window_start", "match_id").agg(F.sum("row_count").cast("long").alias("row_count"))


def stream_landing_counts(spark: SparkSession, match_feed: str, appearance_feed: str, lake: Lake,
                          checkpoint: str, max_files: int | None = None,
                          compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Rows and distinct match ids landed per source and hour of ``loaded_at``.

    Each batch appends (source, hour, match_id, rows) partials; the final
    counts sum rows and count distinct match ids per hour, so late rows update
    their own hour.
    """
    parts = own_table(lake, LANDING_COUNTS, checkpoint)
    feeds = (read_feed(spark, match_feed, "match_reports", max_files).select(
        F.lit("match_reports").alias("source"), "match_id", "loaded_at")
        .unionByName(read_feed(spark, appearance_feed, "appearances", max_files).select(
            F.lit("appearances").alias("source"), "match_id", "loaded_at")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        t = F.col("loaded_at")
        # The hour's start, built from its parts so that it needs no time zone.
        hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
        part = batch.groupBy("source", hour.alias("window_start"), "match_id").agg(
            F.count(F.lit(1)).alias("row_count"))
        parts.append(part, batch_id)

    run(feeds, checkpoint, handle)
    compact_if_due(parts, _COUNT_PARTS, _sum_counts, compact_after)
    table = parts.read(_COUNT_PARTS)
    out = table.groupBy("source", "window_start").agg(
        F.sum("row_count").cast("long").alias("row_count"), F.countDistinct("match_id").alias("distinct_match_ids"))
    return out.select("source", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                      "row_count", "distinct_match_ids")


# --- appearances landed without repeats --------------------------------------------------

def stream_distinct_appearances(spark: SparkSession, feed: str, lake: Lake, checkpoint: str,
                                max_files: int | None = None, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Land the appearance feed with exact repeats removed.

    Streaming deduplication over all ten columns keeps the seen rows in the
    checkpoint's state store, so a repeat arriving in a later batch is
    dropped; each batch's new rows are appended once.
    """
    use_disk_state(spark)
    landed = own_table(lake, DISTINCT_APPEARANCES, checkpoint)
    distinct = read_feed(spark, feed, "appearances", max_files).dropDuplicates()

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed.append(batch, batch_id)

    run(distinct, checkpoint, handle)
    compact_if_due(landed, APPEARANCES, lambda rows: rows.distinct(), compact_after)
    return landed.read(APPEARANCES)


# --- matches whose report and line-ups have all arrived ----------------------------------

_COMPLETE_PARTS = "match_id bigint, reported_at timestamp_ntz, home_lineup_at timestamp_ntz, away_lineup_at timestamp_ntz"


def _earliest(parts: DataFrame) -> DataFrame:
    return parts.groupBy("match_id").agg(*(F.min(c).alias(c) for c in ("reported_at", "home_lineup_at", "away_lineup_at")))


def stream_complete_matches(spark: SparkSession, match_feed: str, appearance_feed: str, lake: Lake, checkpoint: str,
                            max_files: int | None = None, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Matches for which a report and the line-ups of both sides have arrived, and when each did.

    Both feeds update one state per match, kept in the checkpoint: when its report first landed, the codes that its reports
    gave the two sides, and when each team's rows landed. Either feed may come first, by any length of time, so
    the state is never dropped. A match is announced when it becomes complete, and again whenever a late row shows that
    something had landed earlier; of all announcements the earliest times count, in whatever order they are read.
    """
    use_disk_state(spark)
    announced = own_table(lake, COMPLETE_MATCHES, checkpoint)
    keyed = F.col("match_id").isNotNull()
    reports = read_feed(spark, match_feed, "match_reports", max_files).where(keyed).select(
        "match_id", F.col("loaded_at").alias("reported_at"), "home_team_initials", "away_team_initials")
    lineups = read_feed(spark, appearance_feed, "appearances", max_files).where(keyed & F.col("team_initials").isNotNull()).select(
        "match_id", F.struct("team_initials", "loaded_at").alias("lineup"))
    matches = reports.unionByName(lineups, allowMissingColumns=True).groupBy("match_id").agg(
        F.min("reported_at").alias("reported_at"), F.collect_set("home_team_initials").alias("home"), F.collect_set("away_team_initials").alias("away"),
        F.collect_set("lineup").alias("lineups"))

    def landed(codes: str):
        own = F.filter("lineups", lambda x: F.array_contains(codes, x["team_initials"]))
        return F.array_min(F.transform(own, lambda x: x["loaded_at"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = batch.select("match_id", "reported_at", landed("home").alias("home_lineup_at"), landed("away").alias("away_lineup_at"))
        announced.append(found.dropna(), batch_id)

    run(matches, checkpoint, handle, "update")
    compact_if_due(announced, _COMPLETE_PARTS, _earliest, compact_after)
    return _earliest(announced.read(_COMPLETE_PARTS)).withColumn("complete_at", F.greatest("reported_at", "home_lineup_at", "away_lineup_at"))
