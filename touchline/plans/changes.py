"""What later reports and corrections changed in the published outputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.rules import NameRepair
from touchline.operators.events import CAREER_SCORERS_SQL
from touchline.operators.teams import CHAMPION_FOLLOWUP_SQL
from touchline.plans.pipeline import load, transform

COMPARED = ["career_scorers", "champion_followup"]
COLUMNS = ["dataset", "change", "competition_id", "wc_name", "wc_year", "team_name", "player_name", "total_goals", "total_penalty_goals", "ranking", "WT", "team_goals",
           "final_stage", "final_stage_next_wc"]


def changed_rows(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows that only one of two states of some tables has, as often as they differ in number.

    All rows of both states are counted together, those before as -1, so one aggregation compares every table. ``dataset`` is the table's name and ``change``
    says ``removed`` or ``added``. Columns that a table lacks are NULL.
    """
    signed = [state[name].select(F.lit(name).alias("dataset"), "*", F.lit(sign).alias("_n")) for name in before for state, sign in ((before, -1), (after, 1))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), signed)
    columns = [c for c in rows.columns if c != "_n"]
    return rows.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").select(
        *columns, F.when(F.col("_n") < 0, "removed").otherwise("added").alias("change"), F.explode(F.sequence(F.lit(1), F.abs("_n"))).alias("_n")).drop("_n")


def published_changes(editions: DataFrame, match_reports: DataFrame, appearances: DataFrame, repair: NameRepair, since: str) -> DataFrame:
    """Rows of the scorer and champion outputs that differ from what they were at ``since``, before anything landed from then on."""
    def outputs(reports: DataFrame, rows: DataFrame) -> dict[str, DataFrame]:
        tables = transform(reports.sparkSession, editions, reports, rows, repair)
        found = load(tables["edition_summary"], tables["team_editions"], tables["edition_scorers"], repair)
        return {name: found[name] for name in COMPARED}

    landed = F.col("loaded_at") < F.lit(since).cast("timestamp_ntz")
    return changed_rows(outputs(match_reports.where(landed), appearances.where(landed)), outputs(match_reports, appearances)).select(*COLUMNS)


# --- result SQL ------------------------------------------------------------------

def published_changes_sql(since: str) -> str:
    """DuckDB SQL for what ``published_changes`` returns, over the raw tables."""
    earlier = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE loaded_at < TIMESTAMP '{since}')" for t in ("match_reports", "appearances"))
    parts = []
    for name, sql in (("career_scorers", CAREER_SCORERS_SQL), ("champion_followup", CHAMPION_FOLLOWUP_SQL)):
        old, new = f"(WITH {earlier} SELECT * FROM ({sql}))", f"({sql})"
        parts += [f"SELECT '{name}' AS dataset, '{change}' AS change, * FROM (SELECT * FROM {a} EXCEPT ALL SELECT * FROM {b})"
                  for change, a, b in (("removed", old, new), ("added", new, old))]
    return f"SELECT {', '.join(COLUMNS)} FROM ({' UNION ALL BY NAME '.join(parts)})"
