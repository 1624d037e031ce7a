"""Grouping damaged spellings of one name, and proposing repair rules.

Names exported in another encoding lost accented letters: one letter became
U+FFFD or '?'. Spellings also differ in case, in blanks after initials
('D. NAME' / 'D.NAME') and in trailing blanks. Spellings are compared through
*keys*: a normalised spelling where each damaged letter is a wildcard '_'. A
clean spelling also gets the keys that it would have with letters damaged at
the same places as some damaged spelling of its length, so 'M�LLER' and
'MÜLLER' meet at 'M_LLER', however many letters are damaged. Groups are found
by connected components over spellings and keys, so no pairs of spellings are
formed. A spelling that lost half its letters or more fits too many names, and
meets only spellings with its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.rules import NameRepair
from touchline.operators.graphs import connected_components

DAMAGED = "�?"
WILDCARD = "_"

# Accented capital letters and the plain letter each stands for, in pairs.
ACCENTED = "ÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕØÚÙÛÜÝÑÇŠŽČĆĐŁŘŤĎŇ"
PLAIN = "AAAAAAEEEEIIIIOOOOOOUUUUYNCSZCCDLRTDN"


def normalised(name):
    """Upper case, accents folded, blanks after '.' removed, blanks collapsed, damaged letters as '_'."""
    text = F.upper(F.trim(name))
    text = F.regexp_replace(text, r"\.\s+", ".")
    text = F.regexp_replace(text, r"\s+", " ")
    text = F.translate(text, ACCENTED, PLAIN)
    return F.translate(text, DAMAGED, WILDCARD * len(DAMAGED))


def _keys(df: DataFrame, scope: list[str]) -> DataFrame:
    """(node, key): each spelling's own key, and a clean spelling's masked keys
    that some damaged spelling (in the same scope) actually carries.

    Masked keys never join two clean spellings on their own: 'MULLER' and
    'MILLER' share 'M_LLER' only through a damaged 'M�LLER'.
    """
    norm = F.col("_norm")
    within = F.concat_ws("\u0001", F.lit(""), *(F.coalesce(F.col(c), F.lit("")) for c in scope))
    named = df.select("node", "_norm", within.alias("within"), F.length(norm).alias("size"))
    key = F.concat_ws("\u0001", "within", norm).alias("key")
    places = F.filter(F.sequence(F.lit(1), F.col("size")), lambda i: norm.substr(i, F.lit(1)) == WILDCARD)
    damaged = named.where(F.instr(norm, WILDCARD) > 0).select("within", "size", key, places.alias("places")) \
        .where(2 * F.size("places") < F.col("size"))
    masked = F.aggregate("places", norm, lambda text, i: F.overlay(text, F.lit(WILDCARD), i, F.lit(1)))
    others = named.where(F.instr(norm, WILDCARD) == 0).join(damaged.select("within", "size", "places").distinct(), ["within", "size"]) \
        .select("node", F.concat_ws("\u0001", "within", masked).alias("key"))
    return named.select("node", key).unionByName(others.join(damaged.select("key").distinct(), "key", "left_semi").select("node", "key"))


def player_name_clusters(appearances: DataFrame) -> DataFrame:
    """Groups of raw spellings of one player within one team code.

    One row per (team_initials, raw player_name): ``cluster`` is the spelling
    of the group with the most appearance rows (ties: smallest), with the
    group's spelling count and this spelling's row count.
    """
    spellings = (appearances.where(F.col("player_name").isNotNull())
                 .groupBy("team_initials", "player_name").agg(F.count(F.lit(1)).alias("appearances")))
    nodes = spellings.select(F.to_json(F.struct("team_initials", "player_name")).alias("node"), "team_initials",
                             "player_name", "appearances", normalised(F.col("player_name")).alias("_norm"))
    links = _keys(nodes, ["team_initials"])
    comps = connected_components(nodes.select("node"), links)
    grouped = nodes.join(comps, "node")
    best = Window.partitionBy("component").orderBy(F.col("appearances").desc(), F.col("player_name").asc())
    size = Window.partitionBy("component")
    return grouped.select(
        "team_initials", "player_name", F.first("player_name").over(best).alias("cluster"),
        F.count(F.lit(1)).over(size).alias("cluster_size"), "appearances")


def name_rule_suggestions(appearances: DataFrame, match_reports: DataFrame, editions: DataFrame,
                          repair: NameRepair) -> DataFrame:
    """Proposed exact rules for damaged names that no existing rule repairs.

    Player names: a raw spelling with U+FFFD that still holds it after the
    player rules (the '?' fallback cannot repair it) is matched, within its
    team code, to clean spellings through the wildcard keys; the clean
    spelling with the most rows is proposed. Team names: a damaged match
    report name that the team rules leave unchanged is matched, through the
    same keys, to clean names from the match reports and the editions'
    podium. ``support`` is the number of rows carrying the damaged spelling.
    """
    players = (appearances.where(F.col("player_name").isNotNull())
               .groupBy("team_initials", "player_name").agg(F.count(F.lit(1)).alias("rows")))
    players = repair.player_rules.apply(players, "player_name", "team_initials", "_repaired")
    player_out = _suggest(players.withColumnRenamed("player_name", "name"), ["team_initials"], "player")

    sides = match_reports.select(F.explode(F.array(
        F.struct(F.col("home_team_name").alias("name"), F.col("home_team_initials").alias("team_initials")),
        F.struct(F.col("away_team_name").alias("name"), F.col("away_team_initials").alias("team_initials")))).alias("s")
    ).select("s.*").where(F.col("name").isNotNull())
    podium = editions.select(F.explode(F.array("winner", "runners_up", "third", "fourth")).alias("name")).where(
        F.col("name").isNotNull())
    teams = sides.groupBy("name").agg(F.count(F.lit(1)).alias("rows")).unionByName(
        podium.groupBy("name").agg(F.lit(0).cast("long").alias("rows"))).groupBy("name").agg(F.sum("rows").alias("rows"))
    teams = repair.team_rules.apply(teams, "name", None, "_repaired")
    team_out = _suggest(teams.withColumn("team_initials", F.lit(None).cast("string")), [], "team")
    return player_out.unionByName(team_out)


def _suggest(names: DataFrame, scope: list[str], target: str) -> DataFrame:
    """Suggestions for names (name, rows, _repaired, scope...) that stay damaged after repair."""
    node = F.to_json(F.struct(*scope, "name")) if scope else F.col("name")
    nodes = names.select(node.alias("node"), *scope, "name", "rows", "_repaired",
                         normalised(F.col("name")).alias("_norm"))
    links = _keys(nodes, scope)
    damaged = nodes.where(F.col("_repaired").contains("�"))
    clean = nodes.where(~F.col("name").contains("�") & ~F.col("name").contains("?"))
    d_keys = links.join(damaged.select("node"), "node").select(F.col("node").alias("d_node"), "key")
    c_keys = links.join(clean.select("node"), "node").select(F.col("node").alias("c_node"), "key")
    # A damaged spelling has one key (its own); clean spellings reach it only through that key.
    candidates = d_keys.join(c_keys, "key").select("d_node", "c_node").distinct()
    cand = (candidates.join(clean.select(F.col("node").alias("c_node"), F.col("name").alias("replacement"),
                                         F.col("rows").alias("_c_rows")), "c_node"))
    best = Window.partitionBy("d_node").orderBy(F.col("_c_rows").desc(), F.col("replacement").asc())
    chosen = cand.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
    out = damaged.join(chosen, damaged["node"] == chosen["d_node"])
    initials = F.col("team_initials") if scope else F.lit(None).cast("string")
    return out.select(F.lit(target).alias("target"), F.lit("exact").alias("match_kind"), F.col("name").alias("pattern"),
                      "replacement", initials.alias("team_initials"), F.col("rows").cast("long").alias("support"))
