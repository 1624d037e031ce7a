"""The layered batch pipeline: land raw files, transform, publish outputs.

Layers live in the session's lake root (see ``touchline.session``):

* ``raw/<table>``            the landed inputs, unchanged;
* ``transformed/<table>``    edition summary, team editions, edition scorers;
* ``outputs/<table>``        titles per country, career scorers, champion
                             follow-up, and the edition summary republished.

Each step replaces its table and the next step reads it from there, so steps
run in order and each waits for the one before. A step that fails leaves its
table as it was; starting the run again writes every table afresh, never
appending.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from touchline.functions.rules import NameRepair
from touchline.operators import editions as ed
from touchline.operators import events as ev
from touchline.operators import matches as mt
from touchline.operators import teams as tm
from touchline.operators.editions import EDITION_SUMMARY_SQL, TITLES_PER_COUNTRY_SQL
from touchline.operators.events import CAREER_SCORERS_SQL, EDITION_SCORERS_SQL
from touchline.operators.teams import CHAMPION_FOLLOWUP_SQL, TEAM_EDITIONS_SQL
from touchline.session import lake_root
from touchline.sources.lake import Lake
from touchline.sources.landing import LANDED_TABLES, ingest_csv, land
from touchline.sources.tables import read_table

TRANSFORMED = "transformed"
OUTPUTS = "outputs"


def lake_for(spark: SparkSession, source_root: str) -> Lake:
    """The lake of one source: tables built from different sources never mix."""
    digest = hashlib.sha1(source_root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return Lake(spark, f"{lake_root(spark)}/sources/{digest}")


def publish(lake: Lake, df: DataFrame, name: str) -> DataFrame:
    """Replace the rows of ``name`` by those of ``df`` and return them."""
    return lake.spark.read.parquet(lake.write(df, name))


def transform(spark: SparkSession, editions: DataFrame, match_reports: DataFrame, appearances: DataFrame,
              repair: NameRepair, sides: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three transformed tables, as lazy DataFrames.

    ``sides`` (the match sides of the cleaned matches) may be passed in
    already persisted, since two of the tables read them.
    """
    if sides is None:
        sides = mt.match_sides(mt.distinct_matches(match_reports))
    return {
        "edition_summary": ed.edition_summary(editions, repair),
        "team_editions": tm.team_editions(sides, editions, repair),
        "edition_scorers": ev.edition_scorers(appearances, sides, editions, repair),
    }


def load(summary: DataFrame, teams: DataFrame, scorers: DataFrame, repair: NameRepair) -> dict[str, DataFrame]:
    """The three output tables, from the transformed tables."""
    return {
        "titles_per_country": ed.titles_per_country(summary),
        "career_scorers": ev.career_scorers(scorers),
        "champion_followup": tm.champion_followup(teams, summary, repair),
    }


def run_full_refresh(spark: SparkSession, source_root: str, lake: Lake, output_root: str | None = None) -> DataFrame:
    """Rebuild every layer from the raw files and report each written dataset.

    Outputs go to ``outputs/`` in the lake, or to ``output_root`` (any Hadoop
    URI) when given. Returns one row per written dataset with its written
    row count.
    """
    published = Lake(spark, output_root) if output_root else Lake(spark, f"{lake.root}/{OUTPUTS}")
    counts: list[tuple[str, int]] = []

    landed = {}
    for table in LANDED_TABLES:
        landed[table] = land(spark, source_root, table, lake)
        counts.append((f"land_{table}", landed[table].count()))

    repair = NameRepair(read_table(spark, source_root, "name_fixes"))
    written = write_transformed(spark, landed, repair, lake)
    counts += [(name, df.count()) for name, df in written.items()]

    publish(published, written["edition_summary"], "edition_summary")
    for name, df in load(written["edition_summary"], written["team_editions"], written["edition_scorers"],
                         repair).items():
        out = publish(published, df, name)
        counts.append((name, out.count()))

    return spark.createDataFrame(counts, "dataset string, row_count bigint")


def write_transformed(spark: SparkSession, landed: dict[str, DataFrame], repair: NameRepair, lake: Lake) -> dict[str, DataFrame]:
    """Replace the three transformed tables by those of the landed ones, and return them."""
    # The match sides feed both the team and the scorer table: computed once.
    sides = mt.match_sides(mt.distinct_matches(landed["match_reports"])).persist(StorageLevel.MEMORY_AND_DISK)
    written = {}
    for name, df in transform(spark, landed["editions"], landed["match_reports"], landed["appearances"],
                              repair, sides).items():
        written[name] = publish(lake, df, f"{TRANSFORMED}/{name}")
    sides.unpersist()
    return written


def csv_to_outputs(spark: SparkSession, csv_root: str, name_fixes: DataFrame, lake: Lake, output_root: str) -> dict[str, str]:
    """Land the CSV exports under ``csv_root``, transform them and publish the dashboard tables.

    Each of ``edition_summary``, ``career_scorers`` and ``champion_followup`` becomes a plain Parquet folder under ``output_root``
    (any Hadoop URI) and replaces that of the run before. Returns the folder of each.
    """
    repair = NameRepair(name_fixes)
    written = write_transformed(spark, ingest_csv(spark, csv_root, lake), repair, lake)
    outputs = load(written["edition_summary"], written["team_editions"], written["edition_scorers"], repair)
    outputs["edition_summary"] = written["edition_summary"]
    published = Lake(spark, output_root)
    return {name: published.write(outputs[name], name) for name in ("edition_summary", "career_scorers", "champion_followup")}


# --- result SQL ------------------------------------------------------------------

LAND_EDITIONS_SQL = "SELECT * FROM editions"
LAND_MATCH_REPORTS_SQL = "SELECT * FROM match_reports"
LAND_APPEARANCES_SQL = "SELECT * FROM appearances"

_WRITTEN = [("land_editions", LAND_EDITIONS_SQL), ("land_match_reports", LAND_MATCH_REPORTS_SQL),
            ("land_appearances", LAND_APPEARANCES_SQL), ("edition_summary", EDITION_SUMMARY_SQL),
            ("team_editions", TEAM_EDITIONS_SQL), ("edition_scorers", EDITION_SCORERS_SQL),
            ("titles_per_country", TITLES_PER_COUNTRY_SQL), ("career_scorers", CAREER_SCORERS_SQL),
            ("champion_followup", CHAMPION_FOLLOWUP_SQL)]

# One row per written dataset with the row count of the query that makes it.
FULL_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})" for name, sql in _WRITTEN)
