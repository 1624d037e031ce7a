"""Teammates: minutes together on the pitch, and goals in the same matches."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.rules import NameRepair
from touchline.operators.events import event_tokens, keyed_appearances
from touchline.operators.sql_parts import CURRENT_MATCHES_CTE, DISTINCT_APPEARANCES_CTE, repair_cte
from touchline.operators.matches import KNOCKOUT_DECISIONS_SQL
from touchline.operators.timelines import match_lengths, time_on_pitch
from touchline.session import checkpoint_dir

#: A set of scorers counts from this many common matches, and from one in so many of the matches in which its team scored.
LEAST_MATCHES, ONE_IN = 3, 1000
#: Minutes that one number holds, a bit each.
HALF = 60


def _minutes(start: Column, end: Column, first: int) -> Column:
    """The minutes from ``start`` to ``end`` as bits, of the ``HALF`` minutes that begin with ``first``."""
    def below(minute: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.greatest(F.lit(0), F.least(minute - first, F.lit(HALF)))) - 1

    return below(end).bitwiseAND(F.bitwise_not(below(start)))


def teammate_minutes(appearances: DataFrame, current: DataFrame, repair: NameRepair) -> DataFrame:
    """Minutes that each two players of a team spent on the pitch together, over all matches.

    A player's minutes in a match are the bits of two numbers, so several rows of a player combine without counting a minute twice, and
    two players share the bits that both have. Only players of one match side are paired.
    """
    spells = time_on_pitch(appearances, match_lengths(current)).where("leaves > enters").select(
        "match_id", F.upper("team_initials").alias("team_initials"), "player_name",
        *(_minutes(F.col("enters"), F.col("leaves"), at).alias(half) for half, at in (("early", 0), ("late", HALF))))
    named = repair.player(spells, "player_name", "team_initials", "player_name") \
        .groupBy("match_id", "team_initials", "player_name").agg(F.bit_or("early").alias("early"), F.bit_or("late").alias("late"))
    other = named.select("match_id", "team_initials", F.col("player_name").alias("player_b"), F.col("early").alias("early_b"), F.col("late").alias("late_b"))
    together = F.bit_count(F.col("early").bitwiseAND(F.col("early_b"))) + F.bit_count(F.col("late").bitwiseAND(F.col("late_b")))
    return named.withColumnRenamed("player_name", "player_a").join(other, ["match_id", "team_initials"]).where("player_a < player_b") \
        .select("team_initials", "player_a", "player_b", together.alias("minutes")).where("minutes > 0") \
        .groupBy("team_initials", "player_a", "player_b").agg(F.sum("minutes").alias("minutes"), F.count(F.lit(1)).alias("matches"))


def scoring_partners(appearances: DataFrame, repair: NameRepair) -> DataFrame:
    """Sets of two or more players of a team who often score in the same matches.

    Sets grow by one player at a time, and only frequent ones grow further: every part of a frequent set is frequent too. Each match adds the sets
    of its own scorers, so a team on a large share of all rows is spread over its matches.
    """
    spark = appearances.sparkSession
    folder = f"{checkpoint_dir(spark)}/scoring-partners-{uuid.uuid4().hex}"
    goals = event_tokens(keyed_appearances(appearances, "G", "P")).where("goal = 1").select("match_id", F.upper("team_initials").alias("team_initials"), "player_name").distinct()
    repair.player(goals, "player_name", "team_initials", "player_name").distinct().write.parquet(f"{folder}/scorers")
    scorers = spark.read.parquet(f"{folder}/scorers")
    teams = scorers.groupBy("team_initials").agg(F.countDistinct("match_id").alias("scored_in"))

    def frequent(sets: DataFrame) -> DataFrame:
        return sets.groupBy("team_initials", "players").agg(F.count(F.lit(1)).alias("matches")).join(teams, "team_initials") \
            .where((F.col("matches") >= LEAST_MATCHES) & (F.col("matches") * ONE_IN >= F.col("scored_in")))

    sets, size, found = scorers.select("match_id", "team_initials", F.array("player_name").alias("players")), 1, None
    while True:
        frequent(sets).write.parquet(f"{folder}/frequent/{size}")
        known = spark.read.parquet(f"{folder}/frequent/{size}")
        if size > 1:
            found = known if found is None else found.unionByName(known)
            if known.isEmpty():
                break
        kept = sets.join(known, ["team_initials", "players"], "left_semi")
        larger = kept.join(scorers, ["match_id", "team_initials"]).where(F.col("player_name") > F.element_at("players", -1))
        larger.select("match_id", "team_initials", F.array_append("players", F.col("player_name")).alias("players")).write.parquet(f"{folder}/sets/{size + 1}")
        sets, size = spark.read.parquet(f"{folder}/sets/{size + 1}"), size + 1
    return found.select("team_initials", "players", "matches", (F.col("matches") / F.col("scored_in")).alias("share"))


# --- result SQL ------------------------------------------------------------------

_UPPER_APPEARANCES = "(SELECT player_name, upper(team_initials) AS team_initials FROM appearances)"

# Counts the minutes one by one.
TEAMMATE_MINUTES_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {DISTINCT_APPEARANCES_CTE}, decisions AS ({KNOCKOUT_DECISIONS_SQL}),
numbered AS (SELECT *, row_number() OVER () AS id FROM distinct_appearances WHERE match_id IN (SELECT match_id FROM current_matches)),
timed AS (
  SELECT id, regexp_extract(token, '^[A-Z]+') AS code, CAST(regexp_extract(token, '[0-9]+') AS INTEGER) AS minute
  FROM (SELECT id, unnest(string_split(event, ' ')) AS token FROM numbered) WHERE regexp_full_match(token, '[A-Z]+[0-9]{{1,3}}''')
),
spells AS (SELECT id, min(minute) FILTER (WHERE code = 'IH') AS came_on, min(minute) FILTER (WHERE code IN ('OH', 'R', 'RSY')) AS went_off FROM timed GROUP BY id),
{repair_cte("player_fix", _UPPER_APPEARANCES, "player", "player_name", "team_initials", "replace({v}, '?', 'C')")},
on_pitch AS (
  SELECT DISTINCT match_id, upper(n.team_initials) AS team_initials, f.repaired AS player_name, unnest(range(CASE WHEN lineup = 'S' THEN 0 ELSE came_on END,
    least(coalesce(went_off, 999), CASE WHEN decision IN ('extra_time', 'penalties') THEN 120 ELSE 90 END))) AS minute
  FROM numbered n LEFT JOIN spells USING (id) LEFT JOIN decisions USING (match_id)
  JOIN player_fix f ON f.player_name = n.player_name AND f.team_initials = upper(n.team_initials)
)
SELECT a.team_initials, a.player_name AS player_a, b.player_name AS player_b, count(*) AS minutes, count(DISTINCT a.match_id) AS matches
FROM on_pitch a JOIN on_pitch b ON a.match_id = b.match_id AND a.team_initials = b.team_initials AND a.minute = b.minute AND a.player_name < b.player_name GROUP BY ALL"""
