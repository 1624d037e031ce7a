"""Graph jobs over the teams-that-met graph, as iterative DataFrame plans.

Each iteration is a join of the edge list with the current labels or scores
followed by an aggregation; the working table is checkpointed every few
iterations (to the session's checkpoint folder) so the plan does not grow
with the number of iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.matches import HEAD_TO_HEAD_SQL
from touchline.operators.sql_parts import CURRENT_MATCHES_CTE
from touchline.session import checkpoint_dir


def _cut(df: DataFrame, iteration: int, every: int = 5) -> DataFrame:
    if iteration % every == 0:
        checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Connected components of a bipartite node-key graph, as (node, component).

    ``nodes`` has a column ``node``; ``links`` has (node, key), meaning the
    node carries the key. Nodes sharing a key are connected. Min-label
    propagation alternates two aggregations -- the smallest label per key,
    then the smallest label per node -- so no pairs of nodes are ever formed,
    however many nodes share one key. The component is the smallest node.
    """
    labels = _cut(nodes.select("node", F.col("node").alias("label")), 0)
    links = _cut(links.select("node", "key").distinct(), 0)
    while True:
        per_key = links.join(labels, "node").groupBy("key").agg(F.min("label").alias("label"))
        offered = links.join(per_key, "key").select("node", "label")
        new = _cut(labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label")), 0)
        changed = new.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def opponent_components(current: DataFrame) -> DataFrame:
    """Connected sets of team codes linked by having played each other.

    Every pair of codes that met is a key shared by the two, however often they
    met; a code's component is the smallest code reachable through such pairs.
    """
    met = current.select(F.array_sort(F.array("home_team_initials", "away_team_initials")).alias("key")).distinct()
    sides = (met.select("key", F.explode("key").alias("node"))
             .where(F.col("node").isNotNull()))
    nodes = sides.select("node").distinct()
    labels = connected_components(nodes, sides)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("team_initials"), "component",
                                                  "component_size")


def result_cycles(records: DataFrame) -> DataFrame:
    """Trios of teams that lead one another in a circle, from the all-time records of pairs.

    Of two teams that met, the one with more wins leads. Every pair belongs to the team with fewer such pairs, and only the pairs of
    one team are combined, so a team that has met nearly all others adds few combinations.
    """
    pairs = records.where("a_wins <> b_wins").select("team_a", "team_b", "matches", (F.col("a_wins") > F.col("b_wins")).alias("a_leads"))
    degrees = pairs.select(F.explode(F.array("team_a", "team_b")).alias("team")).groupBy("team").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(degrees.select(F.col("team").alias(f"team_{side}"), F.struct("n", "team").alias(side)), f"team_{side}")
    a_owns = F.col("a") < F.col("b")
    owned = _cut(pairs.select(F.least("a", "b").alias("owner"), F.greatest("a", "b").alias("other"), (F.col("a_leads") == a_owns).alias("leads"), "matches"), 0)
    second = owned.select("owner", F.col("other").alias("third"), F.col("leads").alias("leads_third"), F.col("matches").alias("more"))
    closing = owned.select(F.col("owner").alias("other"), F.col("other").alias("third"), F.col("leads").alias("closes"), F.col("matches").alias("most"))
    # A circle runs owner, other, third or the opposite way.
    found = owned.join(second, "owner").where("other < third AND leads <> leads_third").join(closing, ["other", "third"]).where("closes = leads")
    middle, last = F.col("other.team"), F.col("third.team")
    circle = F.when(F.col("leads"), F.array("owner.team", middle, last)).otherwise(F.array("owner.team", last, middle))
    first = (F.array_position("circle", F.array_min("circle")) - 1).cast("int")
    return found.select(circle.alias("circle"), (F.col("matches") + F.col("more") + F.col("most")).alias("matches")).select(
        *(F.get("circle", (first + i) % 3).alias(c) for i, c in enumerate(("team_a", "team_b", "team_c"))), "matches")


def result_edges(current: DataFrame) -> DataFrame:
    """Weighted edges loser -> winner (1), or both ways for a draw (0.5 each)."""
    hi, ai = F.col("home_team_initials"), F.col("away_team_initials")
    hg, ag = F.col("home_team_goals"), F.col("away_team_goals")
    played = current.where(hi.isNotNull() & ai.isNotNull() & hg.isNotNull() & ag.isNotNull())
    home_won = F.struct(ai.alias("src"), hi.alias("dst"), F.lit(1.0).alias("w"))
    away_won = F.struct(hi.alias("src"), ai.alias("dst"), F.lit(1.0).alias("w"))
    draw_a = F.struct(hi.alias("src"), ai.alias("dst"), F.lit(0.5).alias("w"))
    draw_b = F.struct(ai.alias("src"), hi.alias("dst"), F.lit(0.5).alias("w"))
    arr = F.when(hg > ag, F.array(home_won)).when(hg < ag, F.array(away_won)).otherwise(F.array(draw_a, draw_b))
    return played.select(F.inline(arr)).groupBy("src", "dst").agg(F.sum("w").alias("w"))


# Largest edge list that PageRank broadcasts to its iterations.
MAX_BROADCAST_EDGES = 2_000_000
# The virtual node that collects the scores of nodes without outgoing weight.
SPREAD = "\u0000*"


def team_pagerank(current: DataFrame, damping: float = 0.85, tolerance: float = 1e-11,
                  check_every: int = 10) -> DataFrame:
    """PageRank of teams on the graph where losing passes credit to the winner.

    Nodes without outgoing weight (never lost or drew) spread their score
    evenly over all nodes. The spreading goes through a virtual node: each
    such node sends its whole score to it, undamped, and the next step it is
    shared out to all N nodes with weight 1/N, damped like any edge. At the
    fixed point the virtual node holds exactly the dangling mass, so the
    scores are those of the formula; each step is then one broadcast join of
    the scores with the (small, size-checked) edge list and one aggregation,
    reading the previous scores once. The scores are checkpointed every
    ``check_every`` steps, when the change since the last checkpoint is
    measured; the loop stops once it is below ``tolerance``.
    """
    hi, ai = F.col("home_team_initials"), F.col("away_team_initials")
    played = current.where(hi.isNotNull() & ai.isNotNull() & F.col("home_team_goals").isNotNull()
                           & F.col("away_team_goals").isNotNull())
    nodes = _cut(played.select(F.explode(F.array(hi, ai)).alias("node")).distinct(), 0)
    n = nodes.count()
    if n == 0:
        return current.sparkSession.createDataFrame([], "team_initials string, score double, score_rank int")
    edges = result_edges(current)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    regular = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"),
                                              F.lit(True).alias("damped"))
    dangling = nodes.join(out_w, nodes["node"] == out_w["src"], "left_anti").select(
        F.col("node").alias("src"), F.lit(SPREAD).alias("dst"), F.lit(1.0).alias("p"), F.lit(False).alias("damped"))
    spread = nodes.select(F.lit(SPREAD).alias("src"), F.col("node").alias("dst"), F.lit(1.0 / n).alias("p"),
                          F.lit(True).alias("damped"))
    links = _cut(regular.unionByName(dangling).unionByName(spread), 0)
    # The link list is bounded by the pairs of teams that met plus 2N; it is
    # broadcast to every step when its counted size allows, else shuffled.
    if links.count() <= MAX_BROADCAST_EDGES:
        links = F.broadcast(links)
    zero = nodes.select(F.col("node").alias("dst"), F.lit(0.0).alias("x"), F.lit(True).alias("damped"))
    start = dangling.count() / n
    ranks = _cut(nodes.select("node", F.lit(1.0 / n).alias("r")).unionByName(
        current.sparkSession.createDataFrame([(SPREAD, start)], "node string, r double")), 0)
    teleport = (1.0 - damping) / n
    previous = ranks
    for i in count(1):
        sent = ranks.join(links, ranks["node"] == links["src"]).select(
            "dst", (F.col("r") * F.col("p")).alias("x"), "damped")
        received = sent.unionByName(zero).groupBy("dst").agg(
            F.sum(F.when(F.col("damped"), F.col("x")).otherwise(0.0)).alias("f"),
            F.sum(F.when(~F.col("damped"), F.col("x")).otherwise(0.0)).alias("g"))
        ranks = received.select(
            F.col("dst").alias("node"),
            F.when(F.col("dst") == SPREAD, F.col("g")).otherwise(F.lit(teleport) + F.lit(damping) * F.col("f"))
            .alias("r"))
        if i % check_every == 0:
            ranks = _cut(ranks, 0)
            delta = ranks.join(previous.withColumnRenamed("r", "_old"), "node").agg(
                F.sum(F.abs(F.col("r") - F.col("_old")))).first()[0]
            previous = ranks
            if delta < tolerance:
                break
    scored = ranks.where(F.col("node") != SPREAD).select(F.col("node").alias("team_initials"), F.col("r").alias("score"))
    counts = scored.select(F.col("score").alias("s")).groupBy("s").agg(F.count(F.lit(1)).alias("n"))
    return _rank_by_score(scored, counts)


def _rank_by_score(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """score_rank = 1 + number of nodes with a larger score (ranked over the distinct scores)."""
    running = F.sum("n").over(Window.orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select("s", (F.coalesce(running, F.lit(0)) + 1).cast("int").alias("score_rank"))
    return scored.join(ranks, scored["score"] == ranks["s"]).select("team_initials", "score", "score_rank")


# --- result SQL ------------------------------------------------------------------

OPPONENT_COMPONENTS_SQL = f"""WITH RECURSIVE {CURRENT_MATCHES_CTE},
nodes AS (
  SELECT home_team_initials AS node FROM current_matches WHERE home_team_initials IS NOT NULL
  UNION SELECT away_team_initials FROM current_matches WHERE away_team_initials IS NOT NULL
),
edges AS (
  SELECT home_team_initials AS src, away_team_initials AS dst FROM current_matches
  WHERE home_team_initials IS NOT NULL AND away_team_initials IS NOT NULL
  UNION SELECT away_team_initials, home_team_initials FROM current_matches
  WHERE home_team_initials IS NOT NULL AND away_team_initials IS NOT NULL
),
reach(node, label) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node
),
labelled AS (SELECT node, min(label) AS component FROM reach GROUP BY node)
SELECT node AS team_initials, component, count(*) OVER (PARTITION BY component) AS component_size FROM labelled"""

RESULT_CYCLES_SQL = f"""WITH records AS ({HEAD_TO_HEAD_SQL}),
leads AS (SELECT team_a AS leader, team_b AS other, matches FROM records WHERE a_wins > b_wins UNION ALL SELECT team_b, team_a, matches FROM records WHERE a_wins < b_wins)
SELECT x.leader AS team_a, y.leader AS team_b, z.leader AS team_c, x.matches + y.matches + z.matches AS matches
FROM leads x JOIN leads y ON y.leader = x.other JOIN leads z ON z.leader = y.other AND z.other = x.leader
WHERE x.leader < y.leader AND x.leader < z.leader"""
