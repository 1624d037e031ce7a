"""Ordered name-repair rules compiled into one Catalyst expression.

A rule table row says: for values of ``target`` kind, if the value equals
(``exact``), starts with (``prefix``) or contains (``contains``) ``pattern``,
case-sensitively, and -- when the rule names ``team_initials`` -- the row
belongs to that team, replace the value by ``replacement``. Rules are tried
by ascending ``priority`` and the first match wins.

The rule table is configuration: a few hundred rows that do not grow with the
data. It is read once on the driver. A few rules become one ``CASE``; more are
looked up in one broadcast table, by the first letters of the value. Jobs repair
already aggregated or distinct values wherever they can, so the cost scales with
the number of distinct names, not with raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAYER = "player"
TEAM = "team"
CANONICAL = "canonical"
#: Up to so many rules are tried in turn; more are looked up.
FEW_RULES = 16


@dataclass(frozen=True)
class Rule:
    priority: int
    match_kind: str
    pattern: str
    replacement: str
    team_initials: str | None


def load_rule_sets(name_fixes: DataFrame, targets: list[str]) -> dict[str, list[Rule]]:
    """The rules of each target, ordered by priority, read in one pass. The rule table is configuration and doesn't grow with the data."""
    rows = (
        name_fixes.where(F.col("target").isin(*targets) & F.col("pattern").isNotNull())
        .select("target", "priority", "rule_id", "match_kind", "pattern", "replacement", "team_initials")
        .orderBy(F.col("priority").asc_nulls_last(), F.col("rule_id").asc_nulls_last())
        .collect()
    )
    out: dict[str, list[Rule]] = {t: [] for t in targets}
    for r in rows:
        out[r["target"]].append(Rule(r["priority"], r["match_kind"], r["pattern"], r["replacement"], r["team_initials"]))
    return out


def _condition(rule: Rule, value: Column, initials: Column | None) -> Column | None:
    pattern = F.lit(rule.pattern)
    if rule.match_kind == "exact":
        cond = value == pattern
    elif rule.match_kind == "prefix":
        cond = value.startswith(pattern)
    elif rule.match_kind == "contains":
        cond = value.contains(pattern)
    else:
        return None
    if rule.team_initials is not None:
        if initials is None:
            return None
        cond = cond & (initials == F.lit(rule.team_initials))
    return cond


def repair(rules: list[Rule], value: Column, initials: Column | None = None,
           fallback: Column | None = None) -> Column:
    """First matching rule's replacement, else ``fallback`` (default: the value)."""
    default = value if fallback is None else fallback
    expr = None
    for rule in rules:
        cond = _condition(rule, value, initials)
        if cond is None:
            continue
        replacement = F.lit(rule.replacement)
        expr = F.when(cond, replacement) if expr is None else expr.when(cond, replacement)
    return default if expr is None else expr.otherwise(default)


def question_mark_fallback(value: Column) -> Column:
    """Player names exported in another encoding show '?' for a 'C' letter."""
    return F.replace(value, F.lit("?"), F.lit("C"))


class RuleSet:
    """One target's ordered rules and the two ways of applying them."""

    def __init__(self, rules: list[Rule], fallback=None):
        self.rules = rules
        self.fallback = fallback

    def expression(self, value: Column, initials: Column | None = None) -> Column:
        """The repaired value as a single CASE expression, for a few rules."""
        default = value if self.fallback is None else self.fallback(value)
        return repair(self.rules, value, initials, default)

    def apply(self, df: DataFrame, value: str, initials: str | None, out: str) -> DataFrame:
        """Add column ``out``: the repaired ``value`` of each row of ``df``."""
        v, kept = F.col(value), [F.col(f"`{c}`") for c in df.columns if c != out]
        if len(self.rules) <= FEW_RULES:
            return df.select(*kept, self.expression(v, F.col(initials) if initials else None).alias(out))
        # Rules for whole values and beginnings are found by as many letters as every such beginning has.
        known = [(place, r) for place, r in enumerate(self.rules) if r.match_kind in ("exact", "prefix")]
        letters = min((len(r.pattern) for _, r in known if r.match_kind == "prefix"), default=100)
        by_head: dict[str, list[tuple]] = {}
        for place, r in known:
            by_head.setdefault(r.pattern[:letters], []).append((place, r.match_kind == "exact", r.pattern, r.team_initials, r.replacement))
        table = df.sparkSession.createDataFrame(
            list(by_head.items()), "_head string, _rules array<struct<place: int, exact: boolean, pattern: string, team: string, replacement: string>>")
        found = df.join(F.broadcast(table), F.substring(v, 1, letters) == F.col("_head"), "left")

        def applies(rule: Column) -> Column:
            own = rule["team"].isNull() | (rule["team"] == F.col(initials)) if initials else rule["team"].isNull()
            return own & F.when(rule["exact"], v == rule["pattern"]).otherwise(v.startswith(rule["pattern"]))

        first = F.get(F.filter("_rules", applies), F.lit(0))
        hits = [F.when(first.isNotNull(), F.struct(first["place"].alias("place"), first["replacement"].alias("replacement")))]
        for place, r in enumerate(self.rules):
            condition = _condition(r, v, F.col(initials) if initials else None) if r.match_kind == "contains" else None
            if condition is not None:
                hits.append(F.when(condition, F.struct(F.lit(place).alias("place"), F.lit(r.replacement).alias("replacement"))))
        best = F.array_min(F.array(*hits))
        return found.select(*kept, F.when(best.isNull(), v if self.fallback is None else self.fallback(v)).otherwise(best["replacement"]).alias(out))


class NameRepair:
    """The three rule sets of a rule table, loaded once per job.

    ``player`` rules fall back to replacing every '?' by 'C'; ``team`` and
    ``canonical`` rules leave unmatched names unchanged.
    """

    def __init__(self, name_fixes: DataFrame):
        sets = load_rule_sets(name_fixes, [PLAYER, TEAM, CANONICAL])
        self.player_rules = RuleSet(sets[PLAYER], question_mark_fallback)
        self.team_rules = RuleSet(sets[TEAM])
        self.canonical_rules = RuleSet(sets[CANONICAL])

    def player(self, df: DataFrame, name: str, initials: str, out: str) -> DataFrame:
        return self.player_rules.apply(df, name, initials, out)

    def team(self, df: DataFrame, name: str, initials: str | None, out: str) -> DataFrame:
        return self.team_rules.apply(df, name, initials, out)

    def canonical(self, df: DataFrame, name: str, initials: str | None, out: str) -> DataFrame:
        return self.canonical_rules.apply(df, name, initials, out)
