"""Rule tables turned into Column expressions.

Rule tables (device classification rules, canonical HQ list) are small
configuration tables.  They are read once, with a hard row bound, and
compiled into ``CASE WHEN`` expressions so the per-row work runs inside
generated code with no join or shuffle.  A table over the bound is an
error rather than a silent slowdown.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import FALLBACK_GROUP, SIM_ONLY_GROUP
from .expr import any_of, col, like, strip_ws

MAX_RULE_ROWS = 10_000

DEVICE_FIELDS = ("usim_indpnd_svc_yn", "old_eqp_yn", "mdl_factory_nm", "eqp_mdl_petnm_2")


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a configuration table, refusing one larger than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is not a rule table")
    return rows


@dataclass(frozen=True)
class DeviceRules:
    """Ordered first-match rules: (rule_no, device_group, field, pattern)."""

    rules: tuple[tuple[int, str, str, str], ...]

    @classmethod
    def from_df(cls, df: DataFrame) -> "DeviceRules":
        rows = collect_bounded(df.select("rule_no", "device_group", "field", "pattern"),
                               MAX_RULE_ROWS, "device_rules")
        rules = sorted((int(r.rule_no), r.device_group, r.field, r.pattern) for r in rows)
        for _, _, fld, _ in rules:
            if fld not in DEVICE_FIELDS:
                raise ValueError(f"device rule on unknown field {fld!r}")
        return cls(tuple(rules))

    @property
    def groups(self) -> tuple[str, ...]:
        seen: dict[str, None] = {}
        for _, g, _, _ in self.rules:
            seen.setdefault(g, None)
        return tuple(seen)

    @staticmethod
    def _match(fld: str, pattern: str) -> Column:
        c = col(fld)
        return c.isNotNull() & like(c, pattern)

    def group_expr(self) -> Column:
        """device_group of the matching rule with the smallest rule_no, else the fallback group."""
        expr = None
        for _, g, fld, pat in self.rules:
            cond = self._match(fld, pat)
            expr = F.when(cond, F.lit(g)) if expr is None else expr.when(cond, F.lit(g))
        return F.lit(FALLBACK_GROUP) if expr is None else expr.otherwise(F.lit(FALLBACK_GROUP))

    def sim_only_expr(self) -> Column:
        """'Y' when any SIM-only rule matches, else 'N'."""
        preds = [self._match(fld, pat) for _, g, fld, pat in self.rules if g == SIM_ONLY_GROUP]
        return F.when(any_of(preds), F.lit("Y")).otherwise(F.lit("N"))


@dataclass(frozen=True)
class HqRules:
    """Canonical sales HQs: names with rank and retail flag, and name prefixes."""

    hqs: tuple[tuple[str, int, bool], ...]          # (hq, rank, b2c), ordered by rank
    prefixes: tuple[tuple[str, str], ...]           # (prefix without blanks, hq), ordered by rank
    raw_prefixes: tuple[str, ...] = ()              # prefixes as written

    @classmethod
    def from_df(cls, df: DataFrame) -> "HqRules":
        rows = collect_bounded(df.select("hq", "hq_rank", "prefix", "b2c"), MAX_RULE_ROWS, "hq_rules")
        rank: dict[str, int] = {}
        b2c: dict[str, bool] = {}
        for r in rows:
            rank[r.hq] = min(rank.get(r.hq, r.hq_rank), r.hq_rank)
            b2c[r.hq] = b2c.get(r.hq, False) or bool(r.b2c)
        hqs = tuple(sorted(((h, rank[h], b2c[h]) for h in rank), key=lambda t: (t[1], t[0])))
        pref = sorted({(rank[r.hq], r.prefix.replace(" ", ""), r.hq) for r in rows})
        raw = tuple(sorted({r.prefix for r in rows}))
        return cls(hqs, tuple((p, h) for _, p, h in pref), raw)

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(h for h, _, _ in self.hqs)

    @property
    def b2c_names(self) -> tuple[str, ...]:
        return tuple(h for h, _, b in self.hqs if b)

    def hq_expr(self, name: str | Column = "mkt_div_org_nm") -> Column:
        """Canonical HQ of a raw organisation name, NULL when it maps to none.

        Exact match of the trimmed name first; otherwise the blank-free name
        is matched against blank-free prefixes, the lowest-ranked HQ winning.
        """
        s = strip_ws(name)
        compact = F.translate(s, " ", "")
        expr = F.when(s.isin(*self.names), s)
        for p, h in self.prefixes:
            expr = expr.when(compact.startswith(p), F.lit(h))
        return expr.otherwise(F.lit(None).cast("string"))

    def rank_expr(self, hq: str | Column = "hq") -> Column:
        """Canonical HQ rank; unknown names rank after all HQs."""
        expr = None
        for h, r, _ in self.hqs:
            cond = col(hq) == F.lit(h)
            expr = F.when(cond, F.lit(r)) if expr is None else expr.when(cond, F.lit(r))
        last = F.lit(max((r for _, r, _ in self.hqs), default=0) + 1)
        return (last if expr is None else expr.otherwise(last)).cast("int")
