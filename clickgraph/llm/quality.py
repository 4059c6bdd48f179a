"""Quality rules for documents, judged once and kept as a ledger of failure bits.

``judge`` measures every document and sets one bit for each rule it fails. The
measurements and bits can be stored; a policy is a set of rules, so changing
what is rejected, or asking what a rule costs, needs no second look at the
texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgraph.llm.frames import BLANKS, WORD, let, whole_text

#: Words in a window that is compared with the other windows of its text.
WINDOW = 8

#: Each rule by name, in the order of its bit, and what fails it. New rules go
#: at the end, so stored bits keep their meaning.
RULES = {
    "few_words": "ledger.n_words < 20",
    "repeated_words": "100 * ledger.n_repeat_words > 30 * ledger.n_words",
    "many_symbols": "10 * ledger.n_symbols > 3 * ledger.n_words",
    "repeated_lines": "2 * ledger.n_dup_lines > ledger.n_lines",
    "odd_word_length": "ledger.word_chars < 2 * ledger.n_words OR ledger.word_chars > 15 * ledger.n_words",
}

#: Rules that reject a document, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def policy_mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return reduce(lambda mask, rule: mask | 1 << names.index(rule), rules, 0)


def _repeated_words(words: Column) -> Column:
    """Words lying in a window that the text holds at least twice."""
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(
            placed,
            lambda s: F.filter(
                s,
                lambda x, i: F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False)),
            ),
        )
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            F.array_sort(F.transform(again, lambda x: x["i"])),
            start,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )

    windows = let(
        hashed,
        lambda h: F.transform(
            F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, F.lit(WINDOW)))
        ),
    )
    count = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, count).otherwise(0).cast("long")


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``ledger``: measurements and the bits of failed rules.

    The struct holds n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words and ``failed``. A missing text is measured as an empty one,
    which fails ``few_words``. Other columns, whatever their names, stay as
    they are, except one called ``ledger``, which is replaced. Every row is
    judged by itself: repeated rows get equal ledgers, and no data moves.
    """
    body = whole_text(text)
    lines = F.filter(F.split(body, "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "")

    def measure(words: Column) -> Column:
        counts = F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(
                lines,
                lambda x: F.struct(
                    F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")
                ),
            ).alias("lines"),
            _repeated_words(words).alias("n_repeat_words"),
        )
        return counts

    measured = docs.withColumn("ledger", let(F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), measure))
    names = {
        "n_words": "ledger.n_words",
        "word_chars": "ledger.word_chars",
        "n_symbols": "ledger.n_symbols",
        "n_lines": "ledger.lines.n",
        "n_dup_lines": "ledger.lines.dup",
        "n_repeat_words": "ledger.n_repeat_words",
    }
    values = F.struct(*[F.col(path).alias(name) for name, path in names.items()])
    measured = measured.withColumn("ledger", values)
    failed = reduce(
        lambda mask, rule: mask.bitwiseOR(rule),
        [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())],
    )
    return measured.withColumn("ledger", F.col("ledger").withField("failed", failed))


def passes(policy: str = "v1", ledger: str = "ledger") -> Column:
    """Whether a judged document passes a policy."""
    return F.col(f"{ledger}.failed").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablation(judged: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy rejects, and what only it rejects.

    One row a rule: rule, rejected, only_this (documents that would come back
    without the rule). Documents are first counted by their bits, so the rules
    are compared on a handful of rows.
    """
    mask = policy_mask(POLICIES[policy])
    by_bits = judged.groupBy(F.col("ledger.failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    bits = {rule: 1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy]}
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(b).alias("bit")) for r, b in bits.items()]))
    hit = F.col("r.bit").bitwiseAND(F.col("bits")) != 0
    return (
        by_bits.select("bits", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"),
        )
    )
