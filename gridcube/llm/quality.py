"""Quality rules for documents: text statistics and a learned list of threshold rules."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcube.llm.samples import sample_per_class

#: The rules are learned from at most so many documents of each label.
SAMPLE_DOCUMENTS = 2_000
#: A rule must be right for such a share of the documents that it drops, and drop so many.
PRECISION, SUPPORT = 0.95, 5
MOST_RULES, MOST_CONDITIONS, THRESHOLDS = 12, 4, 24


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics of the column text, by built-in functions alone.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words. Repeated
    windows of three words are found by sorting their hashes with the window's
    place in the low bits.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumn("_words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).withColumn("_lines", lines)
    window = F.transform(
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    docs = (
        docs.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_windows", window)
    )
    # the bits that hold any place in the text
    docs = docs.withColumn("_mask", F.expr("shiftleft(1L, length(bin(n_words))) - 1"))
    packed = F.transform("_windows", lambda x, i: x.bitwiseAND(F.bitwise_not(F.col("_mask"))).bitwiseOR(i.cast("long")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_places", F.when(repeats, F.sort_array(packed)).otherwise(F.array().cast("array<long>")))

    def same(x: Column, y: Column) -> Column:
        return x.bitwiseXOR(y).between(0, F.col("_mask"))

    again = F.filter("_places", lambda x, i: same(x, F.get("_places", i + 1)) | same(x, F.get("_places", i - 1)))
    docs = docs.withColumn("_again", F.sort_array(F.transform(again, lambda x: x.bitwiseAND(F.col("_mask")))))
    covered = F.aggregate(
        "_again", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
        lambda seen, at: F.struct((seen["n"] + F.least(at - seen["last"], F.lit(3))).alias("n"), at.alias("last")),
    )
    return docs.withColumn("n_repeat_words", covered["n"]).drop("_words", "_lines", "_windows", "_mask", "_places", "_again")


#: What the rules may look at: statistics, most of them for each word.
MEASURES = {
    "n_words": "cast(n_words as double)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "cast(n_dup_lines as double)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
}


class Condition(NamedTuple):
    """measure > threshold, or measure <= threshold."""

    measure: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.measure] > self.threshold) == self.above

    def column(self) -> Column:
        measure = F.expr(MEASURES[self.measure])
        return measure > self.threshold if self.above else measure <= self.threshold


def _covered(rows: list[dict], rule: list[Condition]) -> tuple[int, int]:
    """Bad and good documents that a rule drops."""
    bad = [row["bad"] for row in rows if all(c.holds(row) for c in rule)]
    return sum(bad), len(bad) - sum(bad)


def _grow(rows: list[dict]) -> list[Condition]:
    """Add the condition with the highest information gain until only bad documents are left."""
    rule: list[Condition] = []
    while len(rule) < MOST_CONDITIONS:
        bad, good = _covered(rows, [])
        if not bad or not good:
            break
        best = (0.0, None)
        for measure in MEASURES:
            values = sorted(rows, key=lambda r: r[measure])
            total = 0
            before = [0, *((total := total + r["bad"]) for r in values)]
            for k in sorted({len(values) * q // THRESHOLDS for q in range(1, THRESHOLDS)} | {good, bad}):
                if not 0 < k < len(values) or values[k - 1][measure] == values[k][measure]:
                    continue
                threshold = (values[k - 1][measure] + values[k][measure]) / 2
                for above, hit, n in ((False, before[k], k), (True, bad - before[k], len(values) - k)):
                    gain = hit * (math.log2(hit / n) - math.log2(bad / (bad + good))) if hit else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(measure, above, threshold))
        if best[1] is None:
            break
        rule.append(best[1])
        rows = [row for row in rows if best[1].holds(row)]
    return rule


def learn_rules(rows: list[dict]) -> list[list[Condition]]:
    """Sequential covering: rules that drop bad documents, each learned from what the earlier ones leave.

    rows hold the measures and bad (0 or 1). A rule grows on two thirds of them,
    loses its last conditions while that helps on the rest, and ends the list
    if it isn't precise enough on all.
    """
    rules: list[list[Condition]] = []
    while len(rules) < MOST_RULES:
        grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
        rule = _grow(grow)

        def worth(part: list[Condition], prune=prune) -> float:
            bad, good = _covered(prune, part)
            return (bad - good) / (bad + good) if bad + good else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        bad, good = _covered(rows, rule)
        if not rule or bad < SUPPORT or bad < PRECISION * (bad + good):
            break
        rules.append(rule)
        rows = [row for row in rows if not all(c.holds(row) for c in rule)]
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The rules as one conditional expression: false for what the first fitting rule drops, else true."""
    out = F.when(F.lit(False), False)
    for rule in rules:
        fits = F.lit(True)
        for condition in rule:
            fits = fits & condition.column()
        out = out.when(fits, False)
    return out.otherwise(True)


def fit_rules(docs: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Learn rules from labels (columns id and quality, 0 or 1) of documents (columns id and text)."""
    known = sample_per_class(labels.where(F.col("quality").isin(0, 1)), "quality", SAMPLE_DOCUMENTS, "id")
    # at most SAMPLE_DOCUMENTS rows for each of two labels
    rows = with_statistics(docs.join(F.broadcast(known.select("id", "quality")), "id"))
    rows = rows.select("id", (1 - F.col("quality").cast("int")).alias("bad"), *(F.expr(e).alias(m) for m, e in MEASURES.items())).collect()
    return learn_rules(sorted((r.asDict() for r in rows), key=lambda r: (hash(r["id"]) * 2654435761 % 2**32, r["n_words"])))


def judge_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Whether to keep each document, by its statistics.

    labels has columns id and quality. Returns one row for each row of docs:
    doc_id, n_words, word_chars (code points in words), n_symbols (characters of
    #*$%&|<>), n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (words in windows of three that the text holds twice or more),
    base_failed (under 50 words, or more than half of them repeated) and kept
    (false if base_failed or a learned rule drops it).

    A null text has no words. Without labels of both kinds no rule is learned.
    Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    rules = fit_rules(docs, labels)
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return with_statistics(docs).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"),
    )
