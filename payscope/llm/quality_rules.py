"""Quality rules kept as a ledger: what each rule measured and a bit for each rule that failed.

Every rule is evaluated once per document. A policy names the rules that
decide, so changing or comparing policies reads only the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.columns import quoted

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Rules in the order of their bits. Each takes the measurements' columns and is true where a document fails.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 1000000",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}

# Version -> rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_words"),
    "v1": ("too_few_words", "repeated_words", "short_words", "long_words", "symbols", "repeated_lines"),
}


def _without(text: Column, signs: str) -> Column:
    return F.translate(text, signs, "")


def policy_mask(policy: str | tuple[str, ...]) -> int:
    """The bits of a policy's rules; ``policy`` is a version or a tuple of rule names."""
    names = POLICIES[policy] if isinstance(policy, str) else policy
    order = list(RULES)
    return sum(1 << order.index(name) for name in names)


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, the measurements and ``failures``, one bit for each failed rule.

    Measurements: ``n_words`` (runs without ASCII white space), ``word_chars``
    (characters in words), ``n_symbols`` (signs of ``SYMBOLS``), ``n_lines``
    and ``n_dup_lines`` (lines with a word; those equal to an earlier one) and
    ``n_repeat_words`` (words in three-word windows that occur at least twice
    in the text). A null or empty text has none of these and so fails for too
    few words. Rows are measured one by one: repeated rows and keys repeat.
    """
    body = F.coalesce(F.col(quoted(text)), F.lit(""))
    bare = F.btrim(body, F.lit(WHITE))
    base = docs.select(F.col(quoted(key)).alias("key"), body.alias("body"),
                       F.when(bare == "", F.array().cast("array<string>"))
                       .otherwise(F.split(bare, "[ \\t-\\r]+")).alias("words"),
                       F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "").alias("lines"))
    # Hash and place of each window, sorted, so equal windows are neighbours.
    windows = F.sort_array(F.filter(F.transform("words", lambda w, i: F.struct(
        F.xxhash64(w, F.get(F.col("words"), i + 1), F.get(F.col("words"), i + 2)).alias("h"), i.alias("i"))),
        lambda x: x["i"] < F.size("words") - 2))
    base = base.select(
        "key", F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("body"), WHITE)).cast("long").alias("word_chars"),
        (F.length("body") - F.length(_without(F.col("body"), SYMBOLS))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"))
    repeated = F.array_sort(F.transform(F.filter(F.transform("windows", lambda x, i: F.struct(
        x["i"].alias("i"), (x["h"].eqNullSafe(F.get(F.col("windows"), i + 1)["h"])
                            | ((i > 0) & x["h"].eqNullSafe(F.get(F.col("windows"), i - 1)["h"]))).alias("again"))),
        lambda x: x["again"]), lambda x: x["i"]))
    base = base.withColumn("again", repeated).drop("windows")
    # Windows at places p < q share words when q - p < 3.
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
    covered = F.aggregate("again", start, lambda acc, p: F.struct(
        (acc["n"] + F.least(F.lit(3), p - acc["last"])).cast("long").alias("n"), p.alias("last")), lambda acc: acc["n"])
    base = base.withColumn("n_repeat_words", covered).drop("again")
    bits = None
    for i, failed in enumerate(RULES.values()):
        bit = F.when(F.expr(failed), F.lit(1 << i)).otherwise(F.lit(0))
        bits = bit if bits is None else bits.bitwiseOR(bit)
    return base.withColumn("failures", bits).withColumnRenamed("key", key)


def keeps(policy: str | tuple[str, ...], failures: str | Column = "failures") -> Column:
    """True where a document passes every rule of the policy."""
    bits = F.col(failures) if isinstance(failures, str) else failures
    return bits.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str | tuple[str, ...]) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects.

    The second count is what dropping the rule would let back in. An empty
    ledger gives zeros.
    """
    names = POLICIES[policy] if isinstance(policy, str) else policy
    mask = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)))
    counts = ledger.agg(*[x for n in names for x in (
        F.count_if(F.col("failures").bitwiseAND(F.lit(policy_mask((n,)))) != 0).alias(f"{n}_failed"),
        F.count_if(mask == policy_mask((n,))).alias(f"{n}_alone"))])
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"{n}_failed").alias("failed"),
                              F.col(f"{n}_alone").alias("only_this")) for n in names])
    return counts.select(F.explode(rows).alias("r")).select("r.*")
