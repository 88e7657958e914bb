"""Rule-based quality filter for text documents, as a short-circuit cascade.

Every document is measured once: words, characters, symbols, repeated
lines and repeated three-word runs.  Documents that pass the basic limits
go through the remaining rules, each tried only if those before it let
the document through.  The order is chosen from the table itself: on a
sample, each rule's cost and share of rejected documents are estimated,
and the rule that rejects most per second comes first.  The order changes
the cost, never the verdict.

Everything runs as DataFrame expressions inside the JVM.

Odd input: null and empty texts have no words and are rejected; repeated
rows are judged alike; an empty table gives an empty result; other columns
are ignored by ``rule_verdicts`` and returned unchanged by
``passing_documents``, whatever their names.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAKS = r"[\x20\x09-\x0D]+"
BREAK_CHARACTERS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A document is rejected where ``rejects``, SQL over the measures and ``text``, is true."""

    name: str
    rejects: str


#: Limits follow published web-corpus filters; typical prose stays far below each of them.
RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("word_length", "word_chars < 2.5 * n_words or word_chars > 12 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.4 * (1 + length(text) - length(replace(text, '\\n', '')))"),
    Rule("exclamations", "length(text) - length(replace(text, '!', '')) > 0.1 * n_words"),
    Rule("capitals", r"length(regexp_replace(text, '[^\\p{Lu}]+', '')) > 0.5 * word_chars"),
    Rule("few_letters", r"length(regexp_replace(text, '[^\\p{L}\\p{M}]+', '')) < 0.5 * word_chars"),
)

#: At most this many documents are looked at to order the rules.
SAMPLE_ROWS = 500


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.get(F.transform(F.array(value), body), 0)


def _repeated_words(runs: Column) -> Column:
    """Words that lie in a three-word run found twice or more, from the runs' hashes in order."""

    def places(s):
        same = lambda x, i: (x["run"] == F.get(s, i - 1)["run"]) | (x["run"] == F.get(s, i + 1)["run"])
        return F.array_compact(F.transform(s, lambda x, i: F.when(same(x, i), x["place"])))

    def covered(p):
        widths = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        return F.aggregate(widths, F.lit(0).cast("long"), lambda total, x: total + x)

    placed = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("place")))
    repeated = _let(F.sort_array(placed), places)
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(
        _let(F.sort_array(repeated), covered)
    )


def measure(rows: DataFrame) -> DataFrame:
    """``rows`` (``doc``, ``text``) with the measures that the rules use; null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BREAK_CHARACTERS))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BREAK_CHARACTERS)) != "")
    words = F.col("words")
    runs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return (
        rows.select("doc", text.alias("text"), F.split(trimmed, BREAKS).alias("words"))
        .select(
            "doc",
            "text",
            F.when(F.get(words, 0) == "", 0).otherwise(F.size(words)).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            F.when(~F.contains("text", F.lit("\n")), 0)
            .otherwise(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))))
            .cast("long")
            .alias("n_dup_lines"),
            F.slice(runs, 1, F.greatest(F.size(words) - 2, F.lit(0))).alias("runs"),
        )
        .withColumn("n_repeat_words", _repeated_words(F.col("runs")))
        .drop("runs")
    )


def order_rules(measured: DataFrame, rules: tuple[Rule, ...] = RULES, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejected documents per second, best first, as found on at most ``rows`` documents.

    Only yes-or-no answers reach the driver, and Spark stops reading once it has enough rows.
    """

    def tried(expression: str) -> tuple[float, float]:
        began = time.perf_counter()
        answers = measured.selectExpr(f"coalesce({expression}, false) as no").head(rows)
        return time.perf_counter() - began, sum(x.no for x in answers) / max(1, len(answers))

    tried("length(text) < 0")
    found = {rule: tried(rule.rejects) for rule in rules}
    return sorted(rules, key=lambda rule: -found[rule][1] / found[rule][0])


def _judged(rows: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    measured = measure(rows)
    kept = F.when(F.col("base_failed"), False)
    for rule in order_rules(measured, rules):
        kept = kept.when(F.expr(rule.rejects), False)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", kept.otherwise(True))


def rule_verdicts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """One row per document: its id, the measures, ``base_failed`` and ``kept``."""
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    return _judged(rows, rules).select(
        F.col("doc").alias(id_column),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def passing_documents(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that every rule lets through, with all their columns.

    The row number keeps the optimiser from moving the filter below the measures, which would
    repeat their computation for every word.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.col(text_column).alias("text"))
    numbered = _judged(rows, rules).withColumn("number", F.monotonically_increasing_id())
    return numbered.filter("kept and number >= 0").select("doc.*")


def document_rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``."""
    return rule_verdicts(spark.read.parquet(f"{tables}/documents.parquet"))
