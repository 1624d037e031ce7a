"""Incremental maintenance of the curated match table and the team table.

Match reports arrive in batches ordered by ``loaded_at``. The curated match
table keeps the latest version of each match. It is stored append-only: each
batch writes only its own per-match latest rows, once, as a numbered batch
(``BatchTable``), and readers resolve the latest version per match with a
maximum. Because "latest" is a maximum, the result is order-independent and
idempotent: re-applying a batch or applying batches in any order gives the
same table, and a batch costs a write proportional to the batch, not to the
table.

The team table is kept in step: only the editions a batch touches -- those of
its rows and those the touched matches belonged to before -- are recomputed
from the latest versions of those editions' matches and replace their old
rows. The team table is small (a row per team and edition) and is written as
a new version per batch.

Progress (the batch number and greatest processed ``loaded_at``) is stored
with every batch, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.rules import NameRepair
from touchline.operators import matches as mt
from touchline.operators import teams as tm
from touchline.operators.sql_parts import CURRENT_MATCHES_CTE, DISTINCT_MATCHES_CTE, MATCH_COLUMN_LIST
from touchline.sources.lake import BatchTable, Lake
from touchline.sources.schemas import MATCH_REPORTS

CURATED_MATCHES = "curated/current_match_reports"
MATCH_VERSIONS = "curated/match_versions"
TEAM_TABLE = "curated/team_editions"
PROGRESS = "curated/batch_progress"

EDITION_KEY = ["competition_id", "edition_year"]
# Committed batches of match versions after which they are compacted.
COMPACT_AFTER = 64


def merge_current(curated: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into a curated match table by match id.

    Only matches present in the batch are recomputed; an older version never
    replaces a newer one and merging the same rows twice changes nothing.
    """
    if curated is None:
        return mt.current_match_reports(batch)
    keys = batch.where(F.col("match_id").isNotNull()).select("match_id").distinct()
    untouched = curated.join(keys, "match_id", "left_anti")
    touched = curated.join(keys, "match_id", "left_semi").unionByName(batch)
    return untouched.unionByName(mt.current_match_reports(touched))


def _edition_join(df: DataFrame, editions: DataFrame, how: str) -> DataFrame:
    cond = None
    for k in EDITION_KEY:
        c = df[k].eqNullSafe(editions[f"_e_{k}"])
        cond = c if cond is None else cond & c
    return df.join(editions, cond, how).drop(*[f"_e_{k}" for k in EDITION_KEY])


def touched_editions(versions: DataFrame, batch: DataFrame) -> DataFrame:
    """Editions of the batch rows and of the stored versions of their matches."""
    keyed = batch.where(F.col("match_id").isNotNull())
    before = versions.join(keyed.select("match_id").distinct(), "match_id", "left_semi").select(*EDITION_KEY)
    eds = keyed.select(*EDITION_KEY).unionByName(before)
    return eds.distinct().select(*[F.col(k).alias(f"_e_{k}") for k in EDITION_KEY])


def current_in_editions(versions: DataFrame, touched: DataFrame) -> DataFrame:
    """Latest versions of matches whose latest version lies in a touched edition.

    The latest version is resolved over *all* versions of every match that has
    any version in those editions, so a match moved to another edition by a
    correction is not counted in its old edition.
    """
    ids = _edition_join(versions, touched, "left_semi").select("match_id").distinct()
    latest = mt.current_match_reports(versions.join(ids, "match_id", "left_semi"))
    return _edition_join(latest, touched, "left_semi")


def update_team_table(team_table: DataFrame | None, current: DataFrame, touched: DataFrame,
                      editions: DataFrame, repair: NameRepair) -> DataFrame:
    """Replace the rows of the touched editions with ones recomputed from ``current``."""
    matches = _edition_join(current, touched, "left_semi")
    fresh = tm.team_editions(mt.match_sides(matches), editions, repair)
    if team_table is None:
        return fresh
    renamed = team_table.withColumnRenamed("wc_year", "edition_year")
    kept = _edition_join(renamed, touched, "left_anti").withColumnRenamed("edition_year", "wc_year")
    return kept.select(*tm.TEAM_EDITION_COLUMNS).unionByName(fresh)


class IncrementalTeamEditions:
    """Keeps the match versions and the team table of one lake up to date."""

    def __init__(self, spark: SparkSession, lake: Lake, editions: DataFrame, repair: NameRepair):
        self.spark = spark
        self.lake = lake
        self.editions = editions
        self.repair = repair
        self.versions = BatchTable(lake, MATCH_VERSIONS)

    def progress(self) -> tuple[int, datetime.datetime | None]:
        """(next batch number, greatest processed loaded_at)."""
        if not self.lake.exists(PROGRESS):
            return 0, None
        row = self.lake.read(PROGRESS).orderBy(F.col("batch").desc()).first()
        return row["batch"] + 1, row["loaded_at"]

    def current(self) -> DataFrame:
        """The curated match table: the latest stored version of every match."""
        return mt.current_match_reports(self.versions.read(MATCH_REPORTS))

    def apply(self, batch: DataFrame, number: int, upto: datetime.datetime) -> None:
        """Merge batch ``number`` (rows up to ``upto``) and record progress."""
        stored = self.versions.read(MATCH_REPORTS)
        touched = touched_editions(stored, batch).persist()
        # A new id each time: after a stop before the progress was saved, the batch comes again, maybe with rows that have
        # landed since. Versions that are stored twice change nothing.
        self.versions.append(mt.current_match_reports(batch), self.versions.next_id())
        current = current_in_editions(self.versions.read(MATCH_REPORTS), touched)
        team_table = self.lake.read(TEAM_TABLE) if self.lake.exists(TEAM_TABLE) else None
        teams = update_team_table(team_table, current, touched, self.editions, self.repair)
        self.lake.write(teams, TEAM_TABLE)
        touched.unpersist()
        progress = self.spark.createDataFrame([(number, upto)], "batch int, loaded_at timestamp_ntz")
        self.lake.write(progress, PROGRESS)

    def run(self, match_reports: DataFrame, boundaries: list[datetime.datetime]) -> DataFrame:
        """Process ``match_reports`` in ``loaded_at`` batches ending at ``boundaries``.

        Batches at or before the stored progress are skipped, so a restarted
        run resumes after the last committed batch.
        """
        number, done = self.progress()
        lower = done
        for upper in boundaries:
            if done is not None and upper <= done:
                continue
            cond = F.col("loaded_at") <= F.lit(upper)
            if lower is not None:
                cond = cond & (F.col("loaded_at") > F.lit(lower))
            self.apply(match_reports.where(cond), number, upper)
            number += 1
            lower = upper
        if self.versions.pending() > COMPACT_AFTER:
            self.versions.compact(MATCH_REPORTS, mt.current_match_reports)
        if not self.lake.exists(TEAM_TABLE):
            return self.spark.createDataFrame([], tm.team_editions(mt.match_sides(self.current()), self.editions,
                                                                   self.repair).schema)
        return self.lake.read(TEAM_TABLE)


def monthly_boundaries(match_reports: DataFrame, months: int = 3) -> list[datetime.datetime]:
    """Batch ends every ``months`` months of ``loaded_at``, covering all rows."""
    lo, hi = match_reports.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if lo is None:
        return []
    out = []
    year, month = lo.year, lo.month
    while True:
        month += months
        year, month = year + (month - 1) // 12, (month - 1) % 12 + 1
        end = datetime.datetime(year, month, 1)
        out.append(min(end, hi) if end > hi else end)
        if end > hi:
            break
    return out


# --- result SQL ------------------------------------------------------------------

# The team table over the latest version of each match.
INCREMENTAL_TEAM_EDITIONS_SQL = "WITH " + CURRENT_MATCHES_CTE + ",\n" + tm.TEAM_EDITIONS_CTE.replace(
    DISTINCT_MATCHES_CTE, f"distinct_matches AS (SELECT {MATCH_COLUMN_LIST} FROM current_matches)") + (
    "\nSELECT * FROM team_editions")
