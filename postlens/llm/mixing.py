"""Mixing of sources to target weights that change while a model trains.

Each source has a schedule: its weight at points of training time, joined by straight lines. The area under
it is the source's weight in the mix; the inverse of its running area turns a source's cumulative words into
training time. A source's documents are put in a fixed random order, taken until the source's target is met,
again from the start where the target exceeds the source, and sorted by the time at which they are due.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.words import WORD_PATTERN
from postlens.operators.joins import with_known_size
from postlens.operators.ranking import ranked

#: (time from 0 to 1, weight) points.
Schedule = Sequence[tuple[float, float]]
#: Areas 5, 2 and 1: the heaviest sources fade out, the middle ones come in late, the others stay.
SCHEDULES: tuple[Schedule, ...] = (((0.0, 6.0), (1.0, 4.0)), ((0.0, 1.0), (0.5, 2.0), (1.0, 3.0)), ((0.0, 1.0), (1.0, 1.0)))
#: Parts into which each source's order is cut, so that no task sums up a whole source.
SLOTS = 1024


def _pieces(schedule: Schedule) -> tuple[float, list[tuple[float, ...]]]:
    """The whole area, and each line's start, weight there, slope, and area before it."""
    if schedule[0][0] != 0 or schedule[-1][0] != 1 or any(w <= 0 for _, w in schedule):
        raise ValueError("a schedule runs from time 0 to 1 and its weights are positive")
    area, out = 0.0, []
    for (t, w), (u, v) in zip(schedule, schedule[1:]):
        out.append((t, w, (v - w) / (u - t), area))
        area += (u - t) * (v + w) / 2
    return area, out


def _targets(sources: DataFrame, schedules: Sequence[Schedule], share: float, most: float) -> DataFrame:
    """Add weight, pieces and target to the table of sources (one row each: source_key, source, source_size)."""
    areas = [_pieces(s) for s in schedules]
    line = ("time", "weight", "slope", "before")
    pieces = F.array(*(F.array(*(F.struct(*(F.lit(float(x)).alias(k) for k, x in zip(line, p))) for p in lines))
                       for _, lines in areas))
    # These windows run over one row for each source.
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(areas)))
    sources = (sources.withColumn("turn", turn)
               .withColumn("weight", F.element_at(F.array(*(F.lit(a) for a, _ in areas)), F.col("turn") + 1))
               .withColumn("pieces", F.element_at(pieces, F.col("turn") + 1))
               .withColumn("limit", most * F.col("source_size"))
               .withColumn("level", F.col("limit") / F.col("weight")))
    # Targets are least(limit, level * weight) at the one level that spends the whole budget: the level that
    # results when the sources full before it are set aside.
    fuller = Window.orderBy("level", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0)))
    return (sources.withColumn("left", left)
            .withColumn("spent", F.max(F.when(F.col("left") <= F.col("level"), F.col("left"))).over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("spent") * F.col("weight"), F.col("limit")))))


def _due(amount: Column) -> Column:
    """Training time at which a schedule's running area reaches the amount."""
    piece = F.element_at(F.filter("pieces", lambda p: p["before"] <= amount), -1)
    rest = amount - piece["before"]
    root = F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * rest * piece["slope"], F.lit(0.0)))
    return F.least(F.lit(1.0), piece["time"] + 2 * rest / (piece["weight"] + root))


def word_count(text: Column) -> Column:
    """The number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def planned(docs: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, share: float = 1.5, most: float = 2.0,
            seed: int = 0, size: Column | None = None) -> DataFrame:
    """One row for each row of docs: `doc` (its columns), size, source_size, target, taken and positions.

    Size is the number of words of `text` unless another size is given, so that docs may do without their texts, which
    are otherwise moved along. Sources by name, null last, take the schedules in
    turn. Together their targets are `share` times all words; none exceeds `most` times its source, and what
    is over is shared out by weight again. positions holds a training time for each time that the document is
    used, taken its words counted as often. Documents without words are never used. The choice depends on
    doc_id and seed only; rows of one doc_id stand together, by a hash of their texts.
    """
    size = word_count(F.col("text")) if size is None else size
    draw = F.xxhash64(F.lit(seed), "doc_id")
    sized = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), size.alias("size"),
                        (F.xxhash64("text") if "text" in docs.columns else size).alias("tie"),
                        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
                        draw.alias("draw"), F.pmod(draw, F.lit(SLOTS)).alias("slot"))
    slots = (docs.select("source", size.alias("size"), F.pmod(draw, F.lit(SLOTS)).alias("slot"))
             .groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
             .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    sources = _targets(slots.groupBy("source_key").agg(F.first("source").alias("source"),
                                                       F.sum("slot_size").alias("source_size")), schedules, share, most)
    before = Window.partitionBy("source_key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (slots.withColumn("slot_start", F.coalesce(F.sum("slot_size").over(before), F.lit(0)))
             .join(sources.select("source_key", "source_size", "weight", "pieces", "target"), "source_key")
             .drop("source", "slot_size"))
    inside = Window.partitionBy("source_key", "slot").orderBy("draw", "doc.doc_id", "tie").rowsBetween(
        Window.unboundedPreceding, -1)
    middle = F.col("slot_start") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    # A document is used in each pass in which its middle lies before the target.
    times = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.ceil((F.col("target") - F.col("middle")) / F.col("source_size"))))
    return (sized.join(slots, ["source_key", "slot"]).withColumn("middle", middle)
            .withColumn("times", F.coalesce(times, F.lit(0)).cast("int"))
            .withColumn("passes", F.when(F.col("times") > 0, F.sequence(F.lit(0), F.col("times") - 1))
                        .otherwise(F.array().cast("array<int>")))
            .select("doc", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"),
                    F.transform("passes", lambda p: _due(
                        (p * F.col("source_size") + F.col("middle")) / F.col("target") * F.col("weight")))
                    .alias("positions")))


def with_places(plan: DataFrame) -> DataFrame:
    """Add places to the rows of planned: the place, from 1, of each use of a document in the training order."""
    plan = with_known_size(plan.withColumn("_row", F.monotonically_increasing_id()))
    uses = plan.select("_row", "doc.doc_id", "size", "source_size", F.explode("positions").alias("position"))
    places = (ranked(uses, "position", "doc_id", "size", "source_size", name="place")
              .groupBy("_row").agg(F.array_sort(F.collect_list("place")).alias("places")))
    return (plan.join(places, "_row", "left").drop("_row")
            .withColumn("places", F.coalesce("places", F.array().cast("array<bigint>"))))


def mixed(docs: DataFrame, in_order: bool = True, **options) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, with the columns of docs and `position`.

    position, from 0 to 1, is the training time at which the document is due; a column of that name is replaced. Rows
    that are written and read again lose their order: sort them by it, or leave the sorting to that time with
    in_order=False. Takes the options of planned.
    """
    docs = docs.drop("position")
    plan = planned(docs, **options).select("doc", F.explode("positions").alias("position"))
    return (plan.orderBy("position", "doc.doc_id") if in_order else plan).select("doc.*", "position")
