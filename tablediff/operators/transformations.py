"""How a copy transformed each column: a search over composed functions such as scaling, date shifts, substrings and code tables.

A candidate prepares the old value (say, to upper case), applies a step with a parameter and may finish by rounding. Parameters are
read off the record pairs themselves: a pair 12 and 1200 proposes the factor 100. The proposals of all pairs are counted in sketches
of fixed size, which keep every frequent one. The frequent ones are then tried on all pairs at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablediff.functions.cells import col, distinct_rows, is_string, quote
from tablediff.plans.align import fields_of


@dataclass(frozen=True)
class Step:
    """A function of ``{x}`` with a parameter ``{p}``, or ``{text}`` if it is a text, learned in hex; ``learn`` is the parameter that leads from ``{x}`` to ``{y}``, or NULL."""

    learn: str
    apply: str


SEPARATORS = "/-_. "
TEXT_STEPS = (
    Step("if(length({y}) > 0 AND instr({x}, {y}) > 0, concat(instr({x}, {y}), ', ', length({y})), NULL)", "substring({x}, {p})"),
    *[Step(f"if(length({{y}}) > 0, nullif(array_position(split({{x}}, '[{s}]'), {{y}}), 0), NULL)", f"split_part({{x}}, '{s}', {{p}})") for s in SEPARATORS],
    Step("if(length({x}) > 0 AND endswith({y}, {x}), hex(left({y}, length({y}) - length({x}))), NULL)", "concat({text}, {x})"),
    Step("if(length({x}) > 0 AND startswith({y}, {x}), hex(right({y}, length({y}) - length({x}))), NULL)", "concat({x}, {text})"),
    Step("if(length({y}) > length({x}) AND lpad({x}, length({y}), '0') = {y}, length({y}), NULL)", "lpad({x}, greatest({p}, length({x})), '0')"),
)
# a ratio of rounded amounts is itself inexact, so coarser readings are proposed too
NUMBER_STEPS = (
    *[Step(f"if({{x}} <> 0, round({{y}} / {{x}}, {digits}), NULL)", "{x} * {p}D") for digits in (2, 4, 6)],
    Step("round({y} - {x}, 6)", "{x} + {p}D"),
)
TIME_STEPS = tuple(
    Step(f"if(timestampadd({u}, timestampdiff({u}, {{x}}, {{y}}), {{x}}) = {{y}}, timestampdiff({u}, {{x}}, {{y}}), NULL)", f"timestampadd({u}, {{p}}, {{x}})")
    for u in ("MONTH", "DAY", "SECOND")
)
TEXT_FORMS = ("{x}", "upper({x})", "lower({x})", "regexp_replace({x}, '[^0-9A-Za-z]', '')")
TIME_FORMS = ("{x}", *[f"date_trunc('{u}', {{x}})" for u in ("SECOND", "DAY", "MONTH")])
DATE_TEXTS = tuple(f"date_format({{x}}, '{f}')" for f in ("yyyy-MM-dd", "yyyyMMdd", "dd.MM.yyyy"))
# by kinds of the old and the new value: forms of the old value, steps, last touches
SEARCHES = {
    ("text", "text"): (TEXT_FORMS, TEXT_STEPS, ("{x}",)),
    ("number", "text"): (("string({x})",), TEXT_STEPS, ("{x}",)),
    ("time", "text"): (DATE_TEXTS, TEXT_STEPS, ("{x}",)),
    ("number", "number"): (("double({x})",), NUMBER_STEPS, ("{x}", "round({x})", "round({x}, 2)")),
    ("text", "number"): (("try_cast({x} AS double)",), NUMBER_STEPS, ("{x}", "round({x})", "round({x}, 2)")),
    ("time", "time"): (tuple(f.format(x="CAST({x} AS timestamp_ntz)") for f in TIME_FORMS), TIME_STEPS, ("{x}",)),
    ("text", "time"): (("try_cast({x} AS timestamp_ntz)",), TIME_STEPS, ("{x}",)),
}
READ_AS = {"text": "{y}", "number": "double({y})", "time": "CAST({y} AS timestamp_ntz)"}


def literal(text: str) -> str:
    """``text`` in SQL, within a rule, where braces are doubled."""
    for c in ("\\", "'"):
        text = text.replace(c, "\\" + c)
    return "'" + text.replace("{", "{{").replace("}", "}}") + "'"


def kind(dtype: T.DataType) -> str:
    if is_string(dtype):
        return "text"
    if isinstance(dtype, T.NumericType):
        return "number"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "time"
    return "flag" if isinstance(dtype, T.BooleanType) else "nested"


@dataclass
class Match:
    """An old column and the new one it may have become; ``x`` and ``y`` are where the pairs hold them."""

    old: str
    new: str
    x: str
    y: str
    kinds: tuple[str, str]
    new_type: T.DataType
    named_alike: bool
    rules: list[str] = field(default_factory=list)  # SQL over {x}, simplest first
    codes: dict[str, str | None] | None = None

    @property
    def same(self) -> str:
        """Whether the value was kept; a value of another kind is a transformed one."""
        return f"({self.x} <=> {self.y})" if self.kinds[0] == self.kinds[1] else "false"

    def follows(self, rule: str) -> str:
        """Whether the new value is what ``rule`` makes of the old one, in the precision of its type."""
        if rule == "{x}":
            return self.same
        made, y = rule.format(x=self.x), READ_AS.get(self.kinds[1], "{y}").format(y=self.y)
        if self.kinds[1] != "number" or rule.startswith("CAST("):
            return f"({made} <=> {y})"
        if isinstance(self.new_type, (T.FloatType, T.DoubleType)):
            return f"({made} <=> {y} OR coalesce(abs({made} - {y}) <= 1e-12 * abs({y}), false))"
        return f"(round({made}, {getattr(self.new_type, 'scale', 0)}) <=> {y})"


def _comparable(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    return F.trim(c) if is_string(dtype) else c


def _matches(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> tuple[list[Match], DataFrame]:
    """Columns that may belong together, and the pairs of distinct records whose ``keys`` agree."""
    old, new = fields_of(left), fields_of(right)
    wanted = [k.upper() for k in keys]
    sides = []
    for df, fields, cell, key in ((left, old, "x", "k"), (right, new, "y", "q")):
        cells = [_comparable(col(f.physical, df), f.dtype).alias(f"{cell}{i}") for i, f in enumerate(fields.values())]
        sides.append(distinct_rows(df.select(*[col(fields[n].physical, df).alias(f"{key}{i}") for i, n in enumerate(wanted)], *cells), f"n{cell}"))
    pairs = sides[0].join(sides[1], [F.col(f"k{i}") == F.col(f"q{i}") for i in range(len(wanted))])
    places = {n: i for i, n in enumerate(new)}
    out = []
    for i, (name, f) in enumerate(old.items()):
        for other in [name] if name in new else [n for n in new if n not in old]:
            g = new[other]
            kinds = kind(f.dtype), kind(g.dtype)
            if name in wanted or "nested" in kinds and (kinds[0] != kinds[1] or name != other):
                continue
            out.append(Match(f.physical, g.physical, f"x{i}", f"y{places[other]}", kinds, g.dtype, name == other))
    return out, pairs


def _propose(pairs: DataFrame, matches: list[Match], one_in: int, most_codes: int) -> list[Match]:
    """Fill in the rules worth trying; returns the matches that may follow a code table."""
    counts = ["count(*) AS pairs", *[f"count_if(NOT {m.same}) AS wrong{i}" for i, m in enumerate(matches)]]
    counts += [f"approx_count_distinct({m.x}) AS values{i}" for i, m in enumerate(matches) if "nested" not in m.kinds]
    row = pairs.selectExpr(*counts).first()
    changed = {i: m for i, m in enumerate(matches) if row[f"wrong{i}"] * one_in > row["pairs"]}
    tried = []
    for m in matches:
        m.rules = ["{x}"]
    for i, m in changed.items():
        forms, steps, ends = SEARCHES.get(m.kinds, ((), (), ()))
        m.rules += [e.format(x=f) for f, e in product(forms, ends)]
        if m.kinds == ("number", "number"):
            m.rules.append("CAST(CAST({x} AS float) AS double)")
        y = READ_AS.get(m.kinds[1], "{y}").format(y=m.y)
        for form, step in product(forms, steps):
            learn = step.learn.format(x=form.format(x=m.x), y=y)
            tried.append((i, form, step, ends, f"approx_top_k(if({m.same}, NULL, string({learn})), 4, 1000)"))
    if tried:
        for (i, form, step, ends, _), top in zip(tried, pairs.selectExpr(*[t[-1] for t in tried]).first()):
            for p, count in top:
                if p not in (None, "NaN", "Infinity", "-Infinity") and count * one_in >= row[f"wrong{i}"]:
                    made = step.apply.replace("{x}", form).replace("{p}", p)
                    if "{text}" in made:
                        made = made.replace("{text}", literal(bytes.fromhex(p).decode()))
                    matches[i].rules += [e.replace("{x}", made) for e in ends]
    for m in matches:
        m.rules = list(dict.fromkeys(m.rules))
    return [m for i, m in changed.items() if "nested" not in m.kinds and 0 < row[f"values{i}"] <= most_codes]


def _code_tables(pairs: DataFrame, matches: list[Match]) -> dict[int, tuple[dict[str, str | None], int, int]]:
    """Per match the most frequent new value of each old one, how many pairs that explains, and how many the commonest new value does."""
    if not matches:
        return {}
    cells = [F.struct(F.lit(i).alias("i"), F.col(m.x).cast("string").alias("x"), F.col(m.y).cast("string").alias("y")) for i, m in enumerate(matches)]
    counts = pairs.select(F.inline(F.array(*cells))).where("x IS NOT NULL").groupBy("i", "x", "y").agg(F.count("*").alias("n")).checkpoint()
    common = {r.i: r.n for r in counts.groupBy("i", "y").agg(F.sum("n").alias("n")).groupBy("i").agg(F.max("n").alias("n")).collect()}
    rules = counts.groupBy("i", "x").agg(F.max(F.struct("n", "y")).alias("top"))
    out = {i: ({}, 0, n) for i, n in common.items()}
    for r in rules.collect():
        codes, explained, n = out[r.i]
        codes[r.x] = r.top.y
        out[r.i] = codes, explained + r.top.n, n
    return out


RESULT = "column_name string, migrated_column string, transformation string, codes map<string,string>, pairs bigint, exceptions bigint, record string, old_value string, new_value string"


def column_transformations(left: DataFrame, right: DataFrame, keys: Sequence[str], one_in: int = 10, most_codes: int = 200) -> DataFrame:
    """The function that turned each column of ``left`` into one of ``right``, and the records that do not follow it.

    Records are paired by ``keys``; equal pairs count once, texts count without the spaces around them. A column that ``right``
    lacks is tried against those that ``left`` lacks. A function counts if at least half of the old values follow it; of several, the
    one followed most, then the simplest. A column that all but one in ``one_in`` pairs keep counts as kept. Parameters proposed by fewer than one in ``one_in`` changed pairs are not tried. A code table says
    what each old value became, for at most ``most_codes`` values; each of its entries must explain more than one pair to pay.

    Result: for every column a row without ``record``, with the function as SQL over the old column (NULL: none found), its ``pairs`` and
    ``exceptions``; and a row for each exception, with its keys in ``record`` and both values.
    """
    matches, pairs = _matches(left, right, keys)
    pairs = pairs.checkpoint()
    session = pairs.sparkSession
    if not matches:
        return session.createDataFrame([], RESULT)
    coded = _propose(pairs, matches, one_in, most_codes)
    tables = {id(m): t for m, t in zip(coded, map(_code_tables(pairs, coded).get, range(len(coded)))) if t}
    score = [f"count({m.x}) AS held{i}" for i, m in enumerate(matches)]
    score += [f"count_if({m.x} IS NOT NULL AND {m.follows(r)}) AS ok{i}_{j}" for i, m in enumerate(matches) for j, r in enumerate(m.rules)]
    row = pairs.selectExpr("count(*) AS pairs", *score).first()

    best: dict[str, tuple[int, Match, str | None]] = {}
    for i, m in enumerate(matches):
        codes, explained, common = tables.get(id(m), ({}, 0, 0))
        scores = [(row[f"ok{i}_{j}"], -j, r) for j, r in enumerate(m.rules)] + [(explained - len(codes), -len(m.rules), None)]
        followed, _, rule = max(scores, key=lambda s: s[:2])
        # between columns of other names, a new value that is common anyway proves nothing
        if followed and 2 * followed >= row[f"held{i}"] + (0 if m.named_alike else common) and followed > best.get(m.old, (0,))[0]:
            m.codes = codes if rule is None else None
            best[m.old] = followed, m, rule

    cells, found = [], []
    for _, m, rule in best.values():
        if rule is None:
            table = F.create_map(*[F.lit(v).cast("string") for item in m.codes.items() for v in item])
            follows = F.try_element_at(table, F.col(m.x).cast("string")).eqNullSafe(F.col(m.y).cast("string"))
            text = "code table"
        else:
            follows, text = F.expr(m.follows(rule)), rule.format(x=quote(m.old) if not m.old.isidentifier() else m.old)
        found.append((m, text, follows))
        cells.append(F.when(~follows, F.struct(F.lit(len(cells)).alias("i"), F.col(m.x).cast("string").alias("old_value"), F.col(m.y).cast("string").alias("new_value"))))
    wrong = pairs.agg(F.count("*").alias("pairs"), *[F.count_if(~f).alias(f"w{i}") for i, (_, _, f) in enumerate(found)]).first()
    rows = [(m.old, m.new, text, m.codes, wrong["pairs"], wrong[f"w{i}"], None, None, None) for i, (m, text, _) in enumerate(found)]
    rows += [(old, None, None, None, wrong["pairs"], None, None, None, None) for old in dict.fromkeys(m.old for m in matches) if old not in best]
    rules = session.createDataFrame(rows, RESULT)
    if not found:
        return rules
    record = F.concat_ws("|", *[F.col(f"k{i}").cast("string") for i in range(len(keys))])
    exceptions = pairs.select(record.alias("record"), F.inline(F.filter(F.array(*cells), lambda c: c.isNotNull())))
    # one short row for each column
    named = session.createDataFrame([(i, *r[:6]) for i, r in enumerate(rows[: len(found)])], "i int, " + RESULT[: RESULT.index(", record")])
    return rules.unionByName(exceptions.join(F.broadcast(named), "i").drop("i"))
