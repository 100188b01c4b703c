"""Lexicon-and-rules sentiment scoring as a Spark job.

The method is the rule-based scheme of Hutto and Gilbert ("VADER: A
Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text",
ICWSM 2014), restricted to the rules that can fire on cleaned text:

1. Split on white space and drop one-character tokens. A token's valence ``v``
   comes from the lexicon, else 0.
2. For a token with ``v != 0``, look at the tokens at distance 1, 2 and 3 before
   it, in turn. If such a token is not in the lexicon: a booster adds
   ``weight * (1, 0.95, 0.9)[d]`` (sign flipped while ``v < 0``), then a
   negator multiplies ``v`` by its weight (-0.74).
3. If a contrast word ('but') occurs, valences before the first one are
   multiplied by 0.5 and those after it by the contrast weight (1.5).
4. ``P = sum(v + 1)`` over ``v > 0``, ``N = sum(1 - v)`` over ``v < 0``, ``Z`` the
   number of tokens with ``v = 0``; ``pos, neg, neu`` are ``P, N, Z`` over
   ``P + N + Z``, rounded half up to 3 places; ``compound = s / sqrt(s^2 + 15)``
   with ``s = sum(v)``, rounded to 4. No tokens gives zeros, NULL text NULLs.

With ``phrases``, some words are scored together: 'never so' and 'never this'
before a word intensify it instead of negating it, 'least' negates the next word
unless 'at' or 'very' stands before it, and 'kind' in 'kind of' has no valence.

The lexicon and the modifiers are tables, so a user can load the published
word list. Plan: one ``posexplode`` of the token arrays, one left join to the
(size-checked, broadcast) word table, a window for the context words, and one
aggregate per text. Words that are in neither list only count towards ``Z``, so
texts with a key of their own lose them before the window sorts its rows. The
window and the aggregate are keyed like the text rows, so when the input is
already hash-partitioned on those keys (as ``clean_text``'s output is) neither
adds a shuffle. Valences are summed as decimals, so shares are exact before
rounding and independent of the order of addition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Exact type for valences: up to 6 integer and 12 fractional digits, small
# enough for Spark to keep in a long.
VALENCE = "decimal(18,12)"
# Dampening of a booster at distance 1, 2 and 3.
DISTANCE_SCALES = (Decimal("1"), Decimal("0.95"), Decimal("0.9"))
# Factor for valences before the first contrast word.
BEFORE_CONTRAST = Decimal("0.5")
# Factors of 'never so' and 'never this' by the distance of 'never', and of 'least'.
NEVER_SO = {2: Decimal("1.5"), 3: Decimal("1.25")}
LEAST = Decimal("-0.74")
# Normalisation constant of the compound score.
COMPOUND_ALPHA = 15.0
DEFAULT_THRESHOLD = 0.05

NEGATOR = "negator"
BOOSTER = "booster"
CONTRAST = "contrast"


def scoring_words(text: Column) -> Column:
    """Tokens that are scored: white-space split, one-character tokens dropped."""
    return F.filter(F.split(text, r"(?U)\s+", -1), lambda w: F.char_length(w) > 1)


def word_table(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """One row per known word: ``(tok, v0, kind, weight)``; ``v0`` is NULL for a
    word that is only a modifier."""
    lex = lexicon.select(F.col("token").alias("tok"), F.col("valence").cast(VALENCE).alias("v0"),
                         F.lit(None).cast("string").alias("kind"), F.lit(None).cast("double").alias("weight"))
    mods = modifiers.select(F.col("token").alias("tok"), F.lit(None).cast(VALENCE).alias("v0"),
                            "kind", "weight")
    return (lex.unionByName(mods).groupBy("tok")
            .agg(F.max("v0").alias("v0"), F.max("kind").alias("kind"), F.max("weight").alias("weight")))


def _dec(c: Column) -> Column:
    return c.cast(VALENCE)


def score_texts(texts: DataFrame, lexicon: DataFrame, modifiers: DataFrame, keys: list[str],
                text_col: str = "full_text", keep_text: bool = False,
                before_contrast: Decimal = BEFORE_CONTRAST, partitioned: bool = False,
                phrases: bool = False) -> DataFrame:
    """Score the text of each row of ``texts`` (unique on ``keys``).

    Returns ``keys + [pos, neg, neu, compound]`` (doubles), plus the text column
    when ``keep_text``. The text is carried on each row's first token only, so
    long texts are not copied once per token. Unless ``partitioned`` says the
    rows are already hash-partitioned on ``keys``, with one text for each key,
    the texts are shuffled by key before they are split into tokens, so the
    shuffle moves one row per text rather than one per token.
    """
    words = word_table(lexicon, modifiers)
    words = F.broadcast(words)  # a fixed list of a few hundred words
    if not partitioned:
        texts = texts.repartition(*keys)
    text = F.col(text_col)
    texts = texts.select(*keys, text.alias("_text"), scoring_words(text).alias("_words"))
    exploded = texts.select(*keys, "_text", F.array_size("_words").alias("_n"), F.posexplode_outer("_words").alias("pos", "tok"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    exploded = exploded.select(*keys, "pos", "tok", F.col("_text").isNull().alias("_null"),
                               F.when(first, F.col("_text")).alias("_text"), F.when(first, F.col("_n")).alias("_n"))
    rows = exploded.join(words, "tok", "left")
    # Where a key may have several texts, their tokens are each other's context, so all of them are needed.
    known_only = partitioned and not phrases
    if known_only:
        rows = rows.where(first | F.col("v0").isNotNull() | F.col("kind").isNotNull())

    ordered = Window.partitionBy(*keys).orderBy("pos")
    # Same partitioning and order, whole frame: Spark evaluates both in one pass.
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def before(value: Column, d: int) -> Column:
        """``value`` of the token ``d`` places before, NULL if it was dropped."""
        return F.first(value).over(ordered.rangeBetween(-d, -d)) if known_only else F.lag(value, d).over(ordered)

    context = [F.min(F.when(F.col("kind") == CONTRAST, F.struct("pos", "weight"))).over(whole).alias("_contrast")]
    for d in range(1, len(DISTANCE_SCALES) + 1):
        context += [before(F.col("v0").isNull(), d).alias(f"_out{d}"),
                    before(F.col("kind"), d).alias(f"_kind{d}"),
                    before(F.col("weight"), d).cast("decimal(10,6)").alias(f"_w{d}")]
        if phrases:
            context.append(F.lag("tok", d).over(ordered).alias(f"_tok{d}"))
    own = F.col("v0")
    if phrases:
        kind_of = (F.col("tok") == "kind") & F.coalesce(F.lead("tok").over(ordered) == "of", F.lit(False))
        own = F.when(~kind_of, own)
    valued = rows.select(*keys, "pos", "_null", "_text", "_n", own.alias("v"), *context)
    # One projection per rule keeps each step's expression small.
    v = F.col("v")
    for d, scale in enumerate(DISTANCE_SCALES, start=1):
        applies = F.coalesce(F.col(f"_out{d}"), F.lit(False))
        sign = F.when(v < 0, F.lit(-1)).otherwise(F.lit(1))
        boosted = _dec(v + _dec(F.lit(scale) * F.col(f"_w{d}")) * sign)
        valued = valued.withColumn("v", F.when(applies & (F.col(f"_kind{d}") == BOOSTER), boosted).otherwise(v))
        negated = _dec(v * F.col(f"_w{d}"))
        changed = F.when(applies & (F.col(f"_kind{d}") == NEGATOR), negated)
        if phrases and d in NEVER_SO:
            never_so = applies & (F.col(f"_tok{d}") == "never") & F.col(f"_tok{d - 1}").isin("so", "this")
            changed = F.when(never_so, _dec(v * F.lit(NEVER_SO[d]))).when(applies & (F.col(f"_kind{d}") == NEGATOR), negated)
        valued = valued.withColumn("v", changed.otherwise(v))
    if phrases:
        least = (F.col("_tok1") == "least") & F.col("_out1") & ~F.coalesce(F.col("_tok2").isin("at", "very"), F.lit(False))
        valued = valued.withColumn("v", F.when(least, _dec(v * F.lit(LEAST))).otherwise(v))
    contrast = F.col("_contrast")
    valued = valued.withColumn(
        "v", F.when(contrast.isNull(), v)
        .when(F.col("pos") < contrast["pos"], _dec(v * F.lit(before_contrast)))
        .when(F.col("pos") > contrast["pos"], _dec(v * contrast["weight"].cast("decimal(10,6)")))
        .otherwise(v))
    valued = valued.select(*keys, "_null", "_text", "_n",
                           F.when(F.col("pos").isNotNull(), F.coalesce(_dec(v), _dec(F.lit(0)))).alias("v"))

    zero = _dec(F.lit(0))
    sums = valued.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("v") > 0, F.col("v") + 1)), zero).alias("P"),
        F.coalesce(F.sum(F.when(F.col("v") < 0, 1 - F.col("v"))), zero).alias("N"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count_if(F.col("v") != 0)).alias("Z"),
        F.coalesce(F.sum("v"), zero).alias("S"),
        F.max("_null").alias("_null"),
        F.max("_text").alias("_text"),
    )
    total = (F.col("P") + F.col("N") + F.col("Z")).cast("decimal(24,14)")

    def share(part: str) -> Column:
        exact = F.col(part).cast("decimal(24,14)") / total
        return F.when(total > 0, F.round(exact, 3).cast("double")).otherwise(F.lit(0.0))

    s = F.col("S").cast("double")
    compound = F.round(s / F.sqrt(s * s + F.lit(COMPOUND_ALPHA)), 4)
    out = [
        F.when(~F.col("_null"), share("P")).alias("pos"),
        F.when(~F.col("_null"), share("N")).alias("neg"),
        F.when(~F.col("_null"), share("Z")).alias("neu"),
        F.when(~F.col("_null"), compound).alias("compound"),
    ]
    if keep_text:
        out = [F.col("_text").alias(text_col)] + out
    return sums.select(*keys, *out)


def label_of(pos: Column, neg: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """1 if ``pos >= threshold``, else -1 if ``neg >= threshold``, else 0; positive
    is tested first and ``compound`` is not used. NULL shares give NULL."""
    return (F.when(pos.isNull(), F.lit(None))
            .when(pos >= threshold, F.lit(1))
            .when(neg >= threshold, F.lit(-1))
            .otherwise(F.lit(0))).cast("int")


def phrase_label_changes(labelled: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """``(_id, full_text, target, phrase_target)``: labelled posts whose label changes when phrases are scored together."""
    some = labelled.where(F.col("full_text").rlike(r"\b(never|least|kind)\b"))
    again = label_texts(some, lexicon, modifiers, ["_id", "target"], label_col="phrase_target", phrases=True)
    return again.where("phrase_target != target").select("_id", "full_text", "target", "phrase_target")


def label_texts(texts: DataFrame, lexicon: DataFrame, modifiers: DataFrame, keys: list[str],
                text_col: str = "full_text", threshold: float = DEFAULT_THRESHOLD,
                label_col: str = "target", partitioned: bool = False, phrases: bool = False) -> DataFrame:
    """``keys + [text_col, label_col]``: each text with its sentiment label."""
    scored = score_texts(texts, lexicon, modifiers, keys, text_col, keep_text=True, partitioned=partitioned,
                         phrases=phrases)
    return scored.select(*keys, text_col, label_of(F.col("pos"), F.col("neg"), threshold).alias(label_col))
