"""Find spelling variants of words: pairs one edit apart, and the common word that each rare one stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.columns import quoted
from payscope.llm.line_dedup import LOWER, UPPER
from payscope.llm.storage import new_folder, stored

WORD = "[A-Za-z\\u00C0-\\u00FF]+"
PREFIX = 3  # a single edit changes at most two bigrams, so similar words share one of each other's three rarest


def words_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (``doc``, ``word``) per run of letters of every text, with A-Z in lower case; null and empty texts have none."""
    body = F.translate(F.col(quoted(text)), UPPER, LOWER)
    return docs.select(F.col(quoted(key)).alias("doc"), F.explode(F.regexp_extract_all(body, F.lit(WORD), F.lit(0))).alias("word"))


def _with_rare_grams(words: DataFrame) -> DataFrame:
    """Each word with ``rare``, its ``PREFIX`` rarest bigrams by (``count``, ``gram``) and their positions ``p``, and ``pivots``.

    The pivots are the two rare bigrams that do not overlap with the least
    total count. For three bigrams the table of the dynamic programme has
    three cases.
    """
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select("word", F.explode(F.transform(places, lambda p: F.struct(
        F.substring(F.col("word"), p, F.lit(2)).alias("gram"), p.alias("p")))).alias("g")).select("word", "g.gram", "g.p")
    # Words of ``words_of`` have under 10,000 different bigrams at any size of the corpus.
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("count"))
    found = grams.join(F.broadcast(counts), "gram").groupBy("word").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("count", "gram", "p"))), 1, PREFIX).alias("rare"))
    pairs = []
    for i, j in ((0, 1), (0, 2), (1, 2)):
        a, b = F.get("rare", F.lit(i)), F.get("rare", F.lit(j))
        pairs.append(F.when(F.abs(a["p"] - b["p"]) > 1, F.struct((a["count"] + b["count"]).alias("cost"), F.array(a, b).alias("grams"))))
    return found.withColumn("pivots", F.array_min(F.array_compact(F.array(*pairs)))["grams"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (``a``, ``b``), in both orders, one inserted, deleted or replaced character apart.

    ``words`` holds distinct words of at least six letters in ``word``. If
    two words are that near, one's pivots meet the other's rarest bigrams at
    a position and in a length that differ by at most one. The join runs on
    all three, so a frequent bigram is split by position and length. One edit
    leaves the first or the last three letters alone, which is cheap to see
    before a pair is verified.
    """
    grams = _with_rare_grams(words.select("word"))
    ends = F.substring("word", 1, 3).alias("head"), F.substring("word", -3, 3).alias("tail")
    prefixes = grams.select(F.col("word").alias("a"), *ends, F.length("word").alias("length"), F.explode("rare").alias("g")).select(
        "a", F.col("head").alias("a_head"), F.col("tail").alias("a_tail"), "length", "g.gram", "g.p")
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    pivots = (grams.select(F.col("word").alias("b"), *ends, F.explode("pivots").alias("g"))
              .select("b", "head", "tail", "g.gram", "g.p", F.explode(around).alias("longer")).select("*", F.explode(around).alias("later"))
              .select("b", "head", "tail", (F.length("b") + F.col("longer")).alias("length"), "gram", (F.col("p") + F.col("later")).alias("p")))
    met = prefixes.join(pivots, ["gram", "p", "length"]).where(
        ((F.col("head") == F.col("a_head")) | (F.col("tail") == F.col("a_tail"))) & (F.levenshtein("a", "b", 1) == 1))
    both = met.select("a", "b").unionByName(met.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.distinct()


def group_variants(occurrences: DataFrame, min_chars: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Words with their number of near words, the form they vary, and the root that forms lead to.

    ``occurrences`` holds a ``word`` per row; words of fewer characters or
    occurrences ``n`` are left out, and so are nulls. A word's ``form`` is its
    most frequent near word (ties: the first in code-point order) if that
    occurs at least ``times`` as often, else null; ``form_n`` is the form's
    count. ``root`` is the last word when following forms, or the word itself.
    """
    folder = new_folder(occurrences.sparkSession, "spelling")
    counts = occurrences.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = stored(counts.where(F.col("n") >= min_count), f"{folder}/words")
    pairs = near_words(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("bn")), "b")
    # The greatest count first, then the smallest word.
    best = F.min(F.struct((-F.col("bn")).alias("n"), F.col("b").alias("word")))
    nearest = pairs.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= times * F.col("n")
    out = stored(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")), f"{folder}/forms")
    # Counts grow at least ``times`` per step, so chains are short; every round doubles the steps taken.
    links, rounds = out.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), 0
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       f"{folder}/roots-{rounds}")
        if links.where("moved").isEmpty():
            break
        links, rounds = links.drop("moved"), rounds + 1
    return out.join(links.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
