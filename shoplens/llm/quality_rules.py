"""Quality rules as a ledger: each rule is evaluated once per document and leaves a failure bit and its
measurement; versioned policies choose which bits reject, and ablations count what each rule costs.
Everything is a built-in expression of the text column."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import bind

WHITE_SPACE = r"[ \t-\r]+"
SYMBOLS = r"[^#*$%&|<>]+"

#: Rule name to its failure condition over the measurements, in the order of their bits.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "long_words": lambda m: m["word_chars"] > 15 * m["n_words"],
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 75 * m["n_lines"],
}
BASE = ("few_words", "repeated_words")
#: Policy version to the rules that reject under it. Old versions stay, so that stored ledgers can be judged again.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE,
    "v1": (*BASE, "many_symbols", "long_words", "short_words", "repeated_lines"),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules``."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, bits)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which the text holds twice or more.

    The windows' hashes, each with its position in the low bits, are sorted, so equal windows become
    neighbours; neighbours count only if their words are equal too.
    """

    def count(w: Column, bits: Column) -> Column:
        place = lambda key: key.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")
        window_hash = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        keys = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.call_function("shiftleft", window_hash(i), bits).bitwiseOR(i.cast("long")),
        )
        equal_words = lambda a, b: F.forall(F.array(*map(F.lit, range(3))), lambda k: F.get(w, place(a) + k) == F.get(w, place(b) + k))
        same = lambda a, b: (_shift_right(a.bitwiseXOR(b), bits) == 0) & equal_words(a, b)
        repeated = bind(
            F.sort_array(keys),
            lambda s: F.filter(s, lambda x, i: F.coalesce(same(x, F.get(s, i - 1)), F.lit(False)) | F.coalesce(same(x, F.get(s, i + 1)), F.lit(False))),
        )
        covered = F.flatten(F.transform(repeated, lambda x: F.array(place(x), place(x) + 1, place(x) + 2)))
        return F.size(F.array_distinct(covered))

    bits = F.length(F.bin(F.size(words)))
    return F.when(F.size(words) < 3, 0).otherwise(
        bind(F.struct(words.alias("w"), bits.alias("bits")), lambda s: count(s["w"], s["bits"]))
    )


def measurements(text: Column) -> Column:
    """What the rules look at, as one struct of longs; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    of_lines = bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds")))
    of_words = bind(words, lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated")))
    symbols = F.length(F.regexp_replace(text, SYMBOLS, ""))
    return bind(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda s: F.struct(*(
        value.cast("long").alias(name) for name, value in {
            "n_words": s["w"]["n"], "word_chars": s["w"]["chars"], "n_symbols": symbols, "n_lines": s["l"]["n"],
            "n_dup_lines": s["l"]["n"] - s["l"]["kinds"], "n_repeat_words": s["w"]["repeated"],
        }.items())))


def failures(measured: Column) -> Column:
    """The measurements' failure bits, one per rule, as a long."""
    bits = lambda m: [F.when(broken(m), F.lit(1 << k)).otherwise(F.lit(0)) for k, broken in enumerate(RULES.values())]
    return bind(measured, lambda m: reduce(Column.bitwiseOR, bits(m)).cast("long"))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, measurements, failures): one row per row of ``docs``, failures with a bit per broken rule.

    Null and empty texts measure 0 everywhere and fail ``few_words``. Repeated rows stay repeated.
    """
    both = bind(measurements(F.col(text_col)), lambda m: F.struct(m.alias("measurements"), failures(m).alias("failures")))
    return docs.select(F.col(id_col).alias("doc_id"), both.alias("both")).select("doc_id", "both.*")


def passes(failures: Column, policy: str) -> Column:
    """Whether a document with these failure bits is kept under a policy."""
    return failures.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """(rule, failed, only): documents that break each rule of a policy, and those that only this rule rejects.

    ``rows`` is a ledger. Distinct bit patterns are counted first, so only a few rows are left to expand.
    """
    chosen = mask(POLICIES[policy])
    patterns = rows.groupBy(F.col("failures").bitwiseAND(F.lit(chosen)).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[policy])))
    return (
        patterns.select("bits", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only"),
        )
    )


def keep_good(docs: DataFrame, policy: str = "v1", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass a policy, with their columns as they are.

    Each row is judged by its own text, so repeated and null ids don't matter.
    """
    judged = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), failures(measurements(F.col(text_col))).alias("failures"))
    return judged.where(passes(F.col("failures"), policy)).select("row.*")
