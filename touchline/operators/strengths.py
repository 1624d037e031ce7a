"""Team strengths by paired comparison, and each team's chance of winning an edition."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.joins import null_safe_join
from touchline.operators.matches import group_standings, head_to_head, match_sides, sides_with_goals
from touchline.session import checkpoint_dir

#: First year for which chances are given; earlier editions are learned from.
SPLIT_YEAR = 2018
#: Rank of the final among the stages.
FINAL = 8
#: Average matches that are added to each team's earlier record, so that a few results don't decide.
AVERAGE_MATCHES = 5


def team_strengths(current: DataFrame) -> DataFrame:
    """One strength per team code, such that each team's expected score over its games equals its real one.

    A side of strength s is expected to score s / (s + t) against one of strength t; a draw is half a win. One imaginary draw against a
    side of strength 1 keeps the strengths of teams finite that won or lost every game. These are the equations of a logistic
    regression on who met whom, so Spark fits all teams at once, from one row per pair of teams and winner. Only the list of strengths is
    held as a whole, a number per team code.
    """
    spark = current.sparkSession
    pairs = head_to_head(current)
    sides = pairs.select(F.explode(F.array("team_a", "team_b")).alias("team_initials"), "matches")
    teams = sides.groupBy("team_initials").agg(F.sum("matches").alias("games")) \
        .withColumn("place", F.row_number().over(Window.orderBy("team_initials")) - 1)
    checkpoint_dir(spark)
    teams = teams.checkpoint()
    count = teams.count()
    if not count:
        return spark.createDataFrame([], "team_initials string, strength double, games bigint")
    numbered = pairs
    for side in ("a", "b"):
        numbered = numbered.join(teams.select(F.col("team_initials").alias(f"team_{side}"), F.col("place").alias(side)), f"team_{side}")
    games = numbered.select("a", "b", F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("a_wins") + F.col("draws") / 2).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("b_wins") + F.col("draws") / 2).alias("weight")))))
    imaginary = teams.select(F.col("place").alias("a"), F.lit(None).cast("int").alias("b"), F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label"), F.lit(0.5).alias("weight"))

    def met(a, b):
        return Vectors.sparse(count, {a: 1.0} if b is None else {a: 1.0, b: -1.0})

    rows = games.unionByName(imaginary).where("weight > 0").select(F.udf(met, VectorUDT())("a", "b").alias("features"), "label", "weight")
    model = LogisticRegression(weightCol="weight", fitIntercept=False, standardization=False, maxIter=1000, tol=1e-12).fit(rows)
    strengths = spark.createDataFrame([(i, float(s)) for i, s in enumerate(np.exp(model.coefficients.toArray()))], "place int, strength double")
    return teams.join(strengths, "place").select("team_initials", "strength", "games")


def fit_choice(rows: DataFrame, group: list[str], chosen: str, features: list[str], penalty: float = 1.0) -> list[float]:
    """Weights with which the chosen member of each group is likeliest, where chances go with the exponential of the weighted features.

    Newton's method; each step is one aggregation, first within the groups and then over them. Without any group the weights are 0.
    """
    weights, size = np.zeros(len(features)), len(features)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    for _ in range(25):
        share = F.exp(sum((F.col(f) * float(w) for f, w in zip(features, weights)), F.lit(0.0)))
        picked = F.when(F.col(chosen), 1.0).otherwise(0.0)
        inner = rows.groupBy(*group).agg(
            F.sum(share).alias("all"), F.sum(picked).alias("n"), *(F.sum(share * F.col(f)).alias(f"m{i}") for i, f in enumerate(features)),
            *(F.sum(picked * F.col(f)).alias(f"c{i}") for i, f in enumerate(features)),
            *(F.sum(share * F.col(features[i]) * F.col(features[j])).alias(f"s{i}_{j}") for i, j in pairs))
        mean = [F.col(f"m{i}") / F.col("all") for i in range(size)]
        total = inner.agg(*(F.sum(F.col(f"c{i}") - F.col("n") * mean[i]) for i in range(size)),
                          *(F.sum(F.col("n") * (F.col(f"s{i}_{j}") / F.col("all") - mean[i] * mean[j])) for i, j in pairs)).first()
        values = [v or 0.0 for v in total]
        curvature = np.zeros((size, size))
        for (i, j), v in zip(pairs, values[size:]):
            curvature[i, j] = curvature[j, i] = v
        step = np.linalg.solve(curvature + penalty * np.eye(size), np.array(values[:size]) - penalty * weights)
        step /= max(1.0, np.abs(step).max())  # a longer one could overshoot
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return weights.tolist()


def title_odds(current: DataFrame) -> DataFrame:
    """How likely each team is to win its edition, judged after the group stage, for editions from ``SPLIT_YEAR`` on.

    A team's chance depends on its points and goal difference per group match and on its goal difference in all earlier years, each compared with the
    average of the edition's teams. How much each counts is learned from the champions of the editions before ``SPLIT_YEAR``.
    ``champion`` is NULL where no team of the edition has won a final.
    """
    keys = ["competition_id", "edition_year"]
    groups = group_standings(current).where(F.col("edition_year").isNotNull()).groupBy(*keys, "team_initials").agg(
        (F.sum("points") / F.sum("played")).alias("points"), (F.sum(F.col("goals_for") - F.col("goals_against")) / F.sum("played")).alias("margin"))
    years = sides_with_goals(current, "edition_year").groupBy("team_initials", "edition_year").agg(
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("margin"), F.count(F.col("goals_for") - F.col("goals_against")).alias("played"))
    before = Window.partitionBy("team_initials").orderBy("edition_year").rangeBetween(Window.unboundedPreceding, -1)
    records = years.where(F.col("edition_year").isNotNull()).select(
        "team_initials", "edition_year", (F.sum("margin").over(before) / (F.sum("played").over(before) + AVERAGE_MATCHES)).alias("past"))
    finals = match_sides(current).where((F.col("ranking_match") == FINAL) & (F.col("result") == "W")).select(
        "competition_id", F.col("wc_year").alias("edition_year"), "team_initials", F.lit(True).alias("won")).distinct()
    teams = null_safe_join(null_safe_join(groups, records, ["team_initials", "edition_year"], "left"), finals, [*keys, "team_initials"], "left")
    edition, features = Window.partitionBy(*keys), ["points", "margin", "past"]
    compared = teams.fillna(0.0, features).select(
        *keys, "team_initials", *((F.col(f) - F.avg(f).over(edition)).alias(f) for f in features),
        F.when(F.max("won").over(edition), F.coalesce("won", F.lit(False))).alias("champion"))
    checkpoint_dir(current.sparkSession)
    compared = compared.checkpoint()
    weights = fit_choice(compared.where((F.col("edition_year") < SPLIT_YEAR) & F.col("champion").isNotNull()), keys, "champion", features)
    share = F.exp(sum((F.col(f) * w for f, w in zip(features, weights)), F.lit(0.0)))
    return compared.where(F.col("edition_year") >= SPLIT_YEAR).select(
        *keys, "team_initials", (share / F.sum(share).over(edition)).alias("win_chance"), "champion")
