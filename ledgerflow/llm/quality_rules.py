"""Readable quality rules, learned from labelled documents and applied as SQL conditions.

``text_statistics`` measures each whole text with built-in functions. ``learn_rules`` runs
sequential covering on the labelled ones: it grows a conjunction of thresholds that catches
rejected documents and few others, prunes it on rows held back, takes out what it catches and
goes on until no rule is precise enough. ``DecisionList.keeps`` is the ordered list as one
conditional expression; documents that no rule catches are kept.

Learning sees counts of rows per cell of a coarse grid over the statistics, at most
``STEPS + 1`` cells in each direction, never the rows. Null texts measure as empty ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from math import log2
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5
#: Thresholds tried per feature.
STEPS = 9
LARGEST_RULE = 3
#: A rule needs this share of rejected documents among those it catches, and so many of them.
PRECISION = 0.9
LEAST_CAUGHT = 5


def _per_word(name: str) -> Column:
    return F.col(name) / F.greatest(F.col("n_words"), F.lit(1))


def features() -> dict[str, Column]:
    """What rules may compare with a threshold."""
    return {
        "symbols_per_word": _per_word("n_symbols"),
        "exclamations_per_word": _per_word("n_exclamations"),
        "repeated_share": _per_word("n_repeat_words"),
        "mean_word_length": _per_word("word_chars"),
        "words": F.col("n_words").cast("double"),
    }


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count_chars(text: Column, chars: str) -> Column:
    without = text
    for char in chars:
        without = F.replace(without, F.lit(char), F.lit(""))
    return F.char_length(text) - F.char_length(without)


def _covered_words(windows: Column) -> Column:
    """Words in windows that occur more than once; ``windows``: a hash per first word."""
    def repeated(found: Column) -> Column:
        same = F.filter(found, lambda w, i: (F.get(found, i - 1)["hash"] == w["hash"])
                        .eqNullSafe(True) | (F.get(found, i + 1)["hash"] == w["hash"])
                        .eqNullSafe(True))
        return F.array_sort(F.transform(same, lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, i: F.least(
            F.lit(REPEAT_WORDS), F.coalesce(F.get(starts, i + 1) - s, F.lit(REPEAT_WORDS))))
        return F.aggregate(reach, F.lit(0), lambda a, x: a + x)

    ordered = F.sort_array(F.transform(
        windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return _with(_with(ordered, repeated), covered)


def _repeated_words(words: Column) -> Column:
    def count(hashes: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.size(hashes) - REPEAT_WORDS)
        windows = F.transform(firsts, lambda i: F.xxhash64(
            *(F.get(hashes, i + k) for k in range(REPEAT_WORDS))))
        return _with(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0)
                     .otherwise(_covered_words(w)))

    return F.when(F.size(words) <= REPEAT_WORDS, 0).otherwise(
        _with(F.transform(words, lambda w: F.xxhash64(w)), count))


def text_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents' other columns with counts over the whole text.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``; ``n_exclamations``;
    ``n_dup_lines``: lines with a word that an earlier line equals; ``n_repeat_words``: words
    in five-word sequences that occur at least twice in the text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    counts = _with(F.array_remove(F.split(text, SPACE), ""), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        _repeated_words(w).cast("bigint").alias("n_repeat_words")))
    others = [c for c in documents.columns if c != text_column]
    return documents.select(
        *others, counts.alias("_counts"),
        _count_chars(text, SYMBOLS).cast("bigint").alias("n_symbols"),
        _count_chars(text, "!").cast("bigint").alias("n_exclamations"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")
        .alias("n_dup_lines")).select(
        *others, "_counts.*", "n_symbols", "n_exclamations", "n_dup_lines")


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        column = features()[self.feature]
        return column > self.value if self.above else column <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass
class DecisionList:
    """Conjunctions that reject a document, in the order learned."""

    rules: list[list[Threshold]] = field(default_factory=list)

    def keeps(self) -> Column:
        """False where a rule holds; the first one that does decides."""
        verdict = F.lit(True)
        for rule in reversed(self.rules):
            holds = rule[0].column()
            for threshold in rule[1:]:
                holds = holds & threshold.column()
            verdict = F.when(holds, False).otherwise(verdict)
        return verdict

    def __str__(self) -> str:
        return "\n".join("reject if " + " and ".join(map(str, r)) for r in self.rules)


class _Cells:
    """Counts of accepted and rejected rows per grid cell."""

    def __init__(self, rows: list[tuple[tuple[int, ...], int, int]]) -> None:
        self.rows = rows

    def caught(self, rule: list[tuple[int, bool, int]]) -> tuple[int, int]:
        good = bad = 0
        for cell, accepted, rejected in self.rows:
            if all((cell[f] > step) == above for f, above, step in rule):
                good, bad = good + accepted, bad + rejected
        return good, bad

    def without(self, rule: list[tuple[int, bool, int]]) -> _Cells:
        return _Cells([r for r in self.rows
                       if not all((r[0][f] > step) == above for f, above, step in rule)])


def _precision(caught: tuple[int, int]) -> float:
    good, bad = caught
    return (bad + 1) / (good + bad + 2)


def _grow(cells: _Cells, literals: list[tuple[int, bool, int]]) -> list[tuple[int, bool, int]]:
    """Adds the threshold with the best information gain until no accepted row is caught."""
    rule: list[tuple[int, bool, int]] = []
    now = cells.caught(rule)
    while now[0] and now[1] and len(rule) < LARGEST_RULE:
        best = max(((caught[1] * (log2(_precision(caught)) - log2(_precision(now))), x, caught)
                    for x in literals if (caught := cells.caught([*rule, x]))[1]),
                   default=(0, None, None), key=lambda b: b[0])
        if best[0] <= 0:
            break
        rule, now = [*rule, best[1]], best[2]
        cells = _Cells([r for r in cells.rows
                        if (r[0][best[1][0]] > best[1][2]) == best[1][1]])
    return rule


def _prune(cells: _Cells, rule: list[tuple[int, bool, int]]) -> list[tuple[int, bool, int]]:
    """The shortest beginning of the rule that is best on rows it wasn't grown on."""
    lengths = range(1, len(rule) + 1)
    return rule[:max(lengths, key=lambda n: (round(_precision(cells.caught(rule[:n])), 2), -n))]


def learn_rules(statistics: DataFrame, accepted: str = "accepted", id_column: str = "doc_id",
                precision: float = PRECISION) -> DecisionList:
    """Rules that reject documents, from statistics with a 0/1 column ``accepted``.

    Rows with a null label don't count. Two thirds of the rows grow rules, the others prune
    them. Without rejected rows the list is empty and keeps everything.
    """
    values = features()
    names = list(values)
    rows = statistics.where(F.col(accepted).isNotNull()).select(
        F.col(accepted).cast("int").alias("accepted"),
        (F.pmod(F.xxhash64(id_column), F.lit(3)) == 0).alias("held"),
        *(c.alias(n) for n, c in values.items()))
    rejected = rows.where("accepted = 0").approxQuantile(
        names, [(k + 0.5) / STEPS for k in range(STEPS)], 0.01)
    steps = [sorted(set(found)) for found in rejected]
    if not all(steps):
        return DecisionList()
    # cut just beside the rejected documents' own values, so that a rule can enclose them
    grid = [reduce(add, ((F.col(n) > v * 0.98).cast("int") for v in at))
            for n, at in zip(names, steps)]
    counted = (rows.groupBy("held", F.array(*grid).alias("cell"))
               .agg(F.sum("accepted").alias("good"), F.sum(1 - F.col("accepted")).alias("bad"))
               .collect())
    part = {held: _Cells([(tuple(r["cell"]), r["good"], r["bad"])
                          for r in counted if r["held"] == held]) for held in (False, True)}
    literals = [(f, above, step) for f, at in enumerate(steps) for step in range(len(at))
                for above in (True, False)]
    rules = []
    while True:
        rule = _grow(part[False], literals)
        rule = _prune(part[True], rule) if rule else rule
        good, bad = part[False].caught(rule)
        if not rule or bad < LEAST_CAUGHT or bad < precision * (good + bad):
            return DecisionList(rules)
        rules.append([Threshold(names[f], above, steps[f][step] * 0.98)
                      for f, above, step in rule])
        part = {held: cells.without(rule) for held, cells in part.items()}
