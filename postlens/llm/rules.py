"""Quality rules learnt as a decision list over text statistics, in DataFrame functions throughout.

Sequential covering grows a conjunction of thresholds that singles out poor documents, prunes it on documents not
used for growing, and sets aside what it covers. For each condition, the documents still covered are counted anew
between fine quantiles of their own, so a rare kind of poor documents can be singled out too. If a rule isn't
precise, the search starts again from another measure, until none is left.
The rules become one ordered conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import inf, log2, nextafter
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.graph import saved

_SPACE = "\\x20\\x09-\\x0D"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Shares at which each measure is cut, finer towards both ends.
QUANTILES = sorted({i / 64 for i in range(65)} | {x for k in range(7, 17) for x in (2.0**-k, 1 - 2.0**-k)})


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each whole text; the columns of docs but for text stay, under `doc`.

    n_words; word_chars, the code points in words; n_symbols, the signs #*$%&|<>; n_capitals, the letters A-Z;
    n_lines, the lines with a word; n_dup_lines, those equal to an earlier one; n_repeat_words, the words in
    runs of three that occur more than once. A null text counts as empty.
    """
    def without(signs: str) -> Column:
        return F.char_length("body") - F.char_length(F.translate("body", signs, ""))

    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    texts = docs.select(F.struct(*others).alias("doc"), F.coalesce("text", F.lit("")).alias("body"))
    cut = texts.select(
        "doc", F.array_remove(F.split("body", f"[{_SPACE}]+"), "").alias("words"),
        F.filter(F.split("body", "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias("lines"),
        F.char_length(F.translate("body", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        without("#*$%&|<>").cast("long").alias("n_symbols"), without(_LETTERS).cast("long").alias("n_capitals"))
    # Each run of three words as a number: its hash, then its place in as many low bits as the text needs.
    runs = cut.select("*", F.size("words").alias("n"), F.length(F.bin(F.size("words"))).cast("int").alias("bits")).select(
        "*", F.expr("""if(n < 3, array(), transform(sequence(0, n - 3),
            i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | cast(i as bigint)))""").alias("runs"))
    sorted_runs = runs.withColumn("runs", F.sort_array("runs"))
    again = sorted_runs.withColumn("again", F.expr("""sort_array(transform(filter(runs, (r, i) ->
            shiftright(r, bits) = shiftright(get(runs, i - 1), bits) or
            shiftright(r, bits) = shiftright(get(runs, i + 1), bits)), r -> r & (shiftleft(1L, bits) - 1)))"""))
    return again.select(
        "doc", F.col("n").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(transform(again, (p, i) -> least(3L, coalesce(get(again, i + 1), p + 3L) - p)),
            0L, (a, x) -> a + x)""").alias("n_repeat_words"))


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / words,
            "symbol_rate": F.col("n_symbols") / words, "capital_rate": F.col("n_capitals") / words,
            "repeat_share": F.col("n_repeat_words") / words,
            "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))}


@dataclass(frozen=True)
class Condition:
    """A measure above (or not above) a threshold."""

    measure: str
    above: bool
    threshold: float

    def column(self, value: Column | None = None) -> Column:
        """The test of a value: that of text_statistics, unless another is given."""
        value = _measures()[self.measure] if value is None else value
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule) -> Column:
    return reduce(and_, (c.column(F.col(c.measure)) for c in rule), F.lit(True))


def _gains(rows: DataFrame) -> list[tuple[float, Condition]]:
    """The best threshold of each measure and direction by information gain, the highest gain first."""
    names = list(_measures())
    found = rows.agg(*(F.percentile_approx(F.when(F.col("poor") | F.lit(every), F.col(k)), QUANTILES, 100_000).alias(f"{k}_{every}")
                       for k in names for every in (False, True))).first()
    cuts = {k: sorted({*(found[f"{k}_False"] or []), *(found[f"{k}_True"] or [])}) for k in names}
    if not all(cuts.values()):
        return []
    # A bin is how many thresholds a value exceeds; Bucketizer's bins begin with their lower bound.
    bins = [f"bin_{k}" for k in names]
    binned = Bucketizer(inputCols=names, outputCols=bins, splitsArray=[
        [-inf, *(nextafter(t, inf) for t in cuts[k]), inf] for k in names]).transform(rows)
    each = F.array(*(F.struct(F.col(b).alias("bin"), F.col(k).alias("value")) for b, k in zip(bins, names)))
    counts = (binned.select("poor", F.posexplode(each).alias("measure", "x")).groupBy("measure", "x.bin").agg(
        F.count_if(~F.col("poor")), F.count_if("poor"), F.min("x.value"), F.max("x.value")).collect())
    out = []
    for m, name in enumerate(names):
        tally = [tuple(r)[2:] for r in sorted(counts) if r[0] == m]
        good, poor = sum(x[0] for x in tally), sum(x[1] for x in tally)
        best: dict[bool, tuple[float, Condition]] = {}
        low = [0, 0]
        for (g, p, _, last), (_, _, following, _) in zip(tally, tally[1:]):
            low = [low[0] + g, low[1] + p]
            middle = last + (following - last) / 2  # between the values seen, so that others fall to the nearer side
            threshold = middle if middle < following else last
            for above, (g, p) in ((False, low), (True, (good - low[0], poor - low[1]))):
                gain = p * (log2(p / (p + g)) - log2(poor / (poor + good))) if p else 0.0
                if gain > best.get(above, (1e-9,))[0]:
                    best[above] = gain, Condition(name, above, threshold)
        out += best.values()
    return sorted(out, key=lambda x: -x[0])


def _grown(rows: DataFrame, start: Condition, most: int) -> Rule:
    """Add the condition of the highest information gain until only poor documents are left."""
    rule: Rule = (start,)
    while len(rule) < most:
        gains = _gains(rows.where(_covers(rule)))
        if not gains:
            break
        rule += (gains[0][1],)
    return rule


def _pruned(rule: Rule, rows: DataFrame) -> tuple[Rule, float]:
    """The leading conditions that hold up best on documents set aside, and the share of poor ones there."""
    parts = range(1, len(rule) + 1)
    found = rows.agg(*(F.count_if(_covers(rule[:n]) & (F.col("poor") == x)) for n in parts for x in (False, True))).first()
    best = (-1.0, 0, 0.0)
    for n in parts:
        good, poor = found[2 * n - 2], found[2 * n - 1]
        if good + poor:
            best = max(best, ((poor - good) / (good + poor + 2), -n, poor / (good + poor)))
    return rule[:-best[1]], best[2]


def learn_rules(statistics: DataFrame, most_rules: int = 8, most_conditions: int = 4, precision: float = 0.7) -> list[Rule]:
    """Rules that single out poor documents, in order; none if nothing can be learnt.

    statistics has the columns of text_statistics, `poor` (boolean) and `prune` (boolean: not for growing).
    """
    measures = _measures()
    table = saved(statistics.where("poor is not null").select(*(v.alias(k) for k, v in measures.items()), "poor", "prune"))
    rules: list[Rule] = []
    while len(rules) < most_rules:
        for _, start in _gains(table.where("not prune")):
            rule, share = _pruned(_grown(table.where("not prune"), start, most_conditions), table.where("prune"))
            if rule and share >= precision:
                break
        else:
            break
        rules.append(rule)
        table = table.where(~_covers(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents that no rule rejects: CASE WHEN rule THEN false ... ELSE true."""
    out = None
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column()
        out = F.when(test, F.lit(False)) if out is None else out.when(test, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text_statistics of every document, with base_failed and kept.

    base_failed: under 50 words, or more than half of them repeated. The rules are learnt from the other
    documents with a label (doc_id, quality: 0 is poor) whose crc32(doc_id) mod 5 isn't 0; the rest are left
    for measuring. Without labels, every document that passes the base rules is kept.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    statistics = saved(text_statistics(docs).withColumn("base_failed", failed))
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    known = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("poor"))
    training = (statistics.where("not base_failed").withColumn("doc_id", F.col("doc.doc_id")).join(known, "doc_id")
                .where(fold != 0).withColumn("prune", fold == 4))
    return statistics.withColumn("kept", ~F.col("base_failed") & verdict(learn_rules(training)))
