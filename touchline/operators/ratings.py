"""Elo ratings of teams by replaying matches in kick-off order.

An Elo update depends on both teams' ratings after every earlier match they
played, and the teams-that-met graph is typically one connected set, so the
replay is sequential by definition. It is made memory-bounded instead:

* matches are cut into contiguous kick-off ranges of at most
  ``MAX_CHUNK_MATCHES`` rows (boundaries from approximate quantiles; equal
  kick-off times never straddle a boundary);
* each range is sorted inside one task and replayed by ``mapInPandas`` as a
  stream of Arrow batches, starting from the ratings the previous range
  ended with;
* only the ratings -- one value per team code, a table bounded by the
  number of teams -- travel from one range to the next, and each range's
  per-match results are written once to an append-once batch table.

At small scale there is a single range and a single pass.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.sources.lake import BatchTable, Lake, new_run_id

START_RATING = 1500.0
K_FACTOR = 20.0
MAX_CHUNK_MATCHES = 5_000_000

REPLAY_SCHEMA = ("match_id long, home_team_initials string, away_team_initials string, "
                 "home_before double, away_before double, home_after double, away_after double, "
                 "home_team_goals int, away_team_goals int, seq long")


def _replayer(start: dict[str, float], first_seq: int):
    """A ``mapInPandas`` function replaying sorted batches from ``start`` ratings."""

    def replay(batches):
        ratings = dict(start)
        seq = first_seq
        for pdf in batches:
            out = {k: [] for k in ("home_before", "away_before", "home_after", "away_after", "seq")}
            for h, a, hg, ag in zip(pdf["home_team_initials"], pdf["away_team_initials"],
                                    pdf["home_team_goals"], pdf["away_team_goals"]):
                rh = ratings.get(h, START_RATING)
                ra = ratings.get(a, START_RATING)
                expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
                score = 1.0 if hg > ag else (0.5 if hg == ag else 0.0)
                delta = K_FACTOR * (score - expected)
                ratings[h] = ratings.get(h, START_RATING) + delta
                ratings[a] = ratings.get(a, START_RATING) - delta
                out["home_before"].append(rh)
                out["away_before"].append(ra)
                out["home_after"].append(ratings[h])
                out["away_after"].append(ratings[a])
                out["seq"].append(seq)
                seq += 1
            yield pd.DataFrame({
                "match_id": pdf["match_id"].astype("int64"), "home_team_initials": pdf["home_team_initials"],
                "away_team_initials": pdf["away_team_initials"], **out,
                "home_team_goals": pdf["home_team_goals"].astype("int32"),
                "away_team_goals": pdf["away_team_goals"].astype("int32")})

    return replay


def replayable_matches(current: DataFrame) -> DataFrame:
    """Matches with both goals and codes and a readable kick-off, with a time key."""
    m = current.withColumn("kickoff_at", fb.kickoff_timestamp(F.col("kickoff"))).where(
        F.col("home_team_goals").isNotNull() & F.col("away_team_goals").isNotNull()
        & F.col("home_team_initials").isNotNull() & F.col("away_team_initials").isNotNull()
        & F.col("kickoff_at").isNotNull())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return m.select("match_id", "kickoff_at", F.timestamp_diff("MICROSECOND", epoch, F.col("kickoff_at")).alias("_t"),
                    "home_team_initials", "away_team_initials", "home_team_goals", "away_team_goals")


def replayed_matches(current: DataFrame, lake: Lake | None = None,
                     max_chunk: int = MAX_CHUNK_MATCHES) -> DataFrame:
    """Every replayable match with both teams' ratings before and after it.

    With more than ``max_chunk`` matches the replay runs range by range and
    stores each range's results in ``lake`` (required then).
    """
    m = replayable_matches(current)
    cols = ["match_id", "home_team_initials", "away_team_initials", "home_team_goals", "away_team_goals"]
    order = ["_t", "match_id"]
    n = m.count()
    chunks = max(1, math.ceil(n / max_chunk))
    if chunks == 1:
        return m.repartition(1).sortWithinPartitions(*order).select(*cols).mapInPandas(
            _replayer({}, 0), REPLAY_SCHEMA)
    if lake is None:
        raise ValueError("a lake is needed to replay more than one range of matches")
    cuts = sorted(set(m.approxQuantile("_t", [i / chunks for i in range(1, chunks)], 0.001)))
    bounds = [None] + cuts + [None]
    results = BatchTable(lake, f"elo/{new_run_id()}")
    ratings: dict[str, float] = {}
    seq = 0
    for i in range(len(bounds) - 1):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("_t") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col("_t") < F.lit(bounds[i + 1]))
        part = m.where(cond).repartition(1).sortWithinPartitions(*order).select(*cols)
        results.append(part.mapInPandas(_replayer(ratings, seq), REPLAY_SCHEMA), i)
        done = results.read(REPLAY_SCHEMA)
        seq = done.count()
        # Ratings after the last match of each team so far: one row per team.
        last = _final_ratings(done)
        ratings = {r["team_initials"]: r["rating"] for r in last.collect()}
    return results.read(REPLAY_SCHEMA)


def _final_ratings(replayed: DataFrame) -> DataFrame:
    sides = replayed.select(F.inline(F.array(
        F.struct(F.col("home_team_initials").alias("team_initials"), F.col("home_after").alias("rating"),
                 F.col("seq")),
        F.struct(F.col("away_team_initials").alias("team_initials"), F.col("away_after").alias("rating"),
                 F.col("seq")))))
    # Ratings are read after both updates of a match, so a team that played
    # itself has one value for that match; its match count is by match.
    return sides.groupBy("team_initials").agg(
        F.max_by("rating", "seq").alias("rating"), F.count_distinct("seq").alias("matches"))


def team_elo_ratings(current: DataFrame, lake: Lake | None = None) -> DataFrame:
    """Each team's rating after its last replayed match, and its match count."""
    return _final_ratings(replayed_matches(current, lake))


def elo_upsets(current: DataFrame, lake: Lake | None = None) -> DataFrame:
    """Matches won on goals by the side rated lower going into the match."""
    r = replayed_matches(current, lake)
    hg, ag = F.col("home_team_goals"), F.col("away_team_goals")
    home_upset = (hg > ag) & (F.col("home_before") < F.col("away_before"))
    away_upset = (ag > hg) & (F.col("away_before") < F.col("home_before"))
    return r.where(home_upset | away_upset).select(
        "match_id",
        F.when(home_upset, F.col("home_team_initials")).otherwise(F.col("away_team_initials")).alias("winner_initials"),
        F.when(home_upset, F.col("home_before")).otherwise(F.col("away_before")).alias("winner_rating"),
        F.when(home_upset, F.col("away_before")).otherwise(F.col("home_before")).alias("loser_rating"),
    ).withColumn("rating_gap", F.col("loser_rating") - F.col("winner_rating"))
