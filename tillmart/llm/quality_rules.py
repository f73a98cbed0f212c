"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

Each candidate cutoff is tested on labelled documents against the null hypothesis that it rejects
more than its allowed share of a stratum's good documents. Only cutoffs that pass an exact binomial
test are eligible. A rule's cutoffs are nested, so fixed-sequence testing needs no further
correction, and a Bonferroni correction covers rules and strata. See Angelopoulos et al., "Learn
then Test" (2021). Everything here runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.arrays import let
from tillmart.llm.binomial import lower_tail_p_value
from tillmart.llm.columns import WORD_PATTERN, split_words
from tillmart.llm.documents import broadcast_join_if_small, row_key
from tillmart.operators.joins import lookup_join, prefilter_for_batch
from tillmart.operators.rows import evaluate_once, labels_where
from tillmart.session import materialize_as_files

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose `score`, a SQL expression over the `STATISTICS`, exceeds a cutoff.

    `weight` sets the rule's share of the risk budget and of the significance level.
    """

    name: str
    score: str
    cutoffs: Sequence[float]
    weight: float = 1.0


def _geometric_steps(start: float, stop: float, count: int = 24) -> list[float]:
    return [
        round(start * (stop / start) ** (step / (count - 1)), 4)
        for step in range(count)
    ]


RULES = (
    Rule(
        "symbols",
        "try_divide(n_symbols, word_chars)",
        _geometric_steps(0.005, 0.5),
        weight=6,
    ),
    Rule(
        "duplicate_lines",
        "try_divide(n_dup_lines, n_words)",
        _geometric_steps(0.002, 0.5),
    ),
    Rule(
        "repetition", "try_divide(n_repeat_words, n_words)", _geometric_steps(0.05, 0.5)
    ),
    Rule("long_words", "try_divide(word_chars, n_words)", _geometric_steps(5, 40)),
    Rule("short_words", "try_divide(n_words, word_chars)", _geometric_steps(0.2, 1)),
)


def _find_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array items whose `key` occurs more than once. Items must sort by that key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is packed into a long, with its hash in the high bits and its start index in the low
    bits. Sorting these leaves a few candidate duplicates, and only those are compared by text.
    """

    def pack_ngram(word: Column, start: Column) -> Column:
        ngram_hash = F.hash(
            word, *(words[start + offset] for offset in range(1, _WINDOW_WORDS))
        )
        return F.shiftleft(ngram_hash.cast("long"), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        ngram = F.array_join(F.slice(words, start + 1, _WINDOW_WORDS), " ")
        return F.struct(ngram.alias("window"), start.alias("start"))

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    candidates = _find_duplicate_items(
        F.transform(start_words, pack_ngram), lambda x: F.shiftright(x, 32)
    )
    repeats = _find_duplicate_items(
        F.transform(candidates, unpack_ngram), lambda x: x["window"]
    )
    positions = F.transform(
        repeats["start"],
        lambda start: F.array(*(start + i for i in range(_WINDOW_WORDS))),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def text_statistics(text: Column) -> Column:
    """Return a struct of `STATISTICS` computed over the full text. All are 0 for null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_statistics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))),
            _count_repeated_words(words),
        )
        fields = zip(STATISTICS, values)
        return F.struct(*(value.cast("long").alias(name) for name, value in fields))

    return let(split_words(text), compute_statistics)


@dataclass(frozen=True)
class QualityFilter:
    """Applies the base rules, then `rules` with cutoffs per value of the `stratum` column.

    With the given `confidence`, the rules reject at most a fraction `risk` of the good documents
    that pass the base rules, in all strata simultaneously. This assumes the labelled documents are
    a random sample and were not used to choose the rules. Labels are rows of `doc_id` and
    `quality` (1 for good, 0 for bad). Nulls are ignored, and conflicting labels resolve to bad.
    """

    stratum: str = "lang"
    risk: float = 0.05
    confidence: float = 0.95
    rules: Sequence[Rule] = RULES

    def measure(self, documents: DataFrame) -> DataFrame:
        """Compute and materialize each row's `key`, `stratum`, `STATISTICS` and `base_failed`."""
        return materialize_as_files(
            self._statistics(documents, row_key("text", self.stratum))
        )

    def _statistics(self, documents: DataFrame, passthrough: Column) -> DataFrame:
        texts_df = documents.select(
            passthrough, F.struct(self.stratum).alias("stratum"), "text"
        )
        stats_df = evaluate_once(
            texts_df, {"statistics": text_statistics(F.col("text"))}
        )
        stats_df = stats_df.select("*", "statistics.*").drop("text", "statistics")
        too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
            "n_words"
        )
        return stats_df.withColumn(
            "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
        )

    def calibrate(self, stats_df: DataFrame, labels: DataFrame) -> DataFrame:
        """Select a `cutoff` per `stratum` and `rule`, and return it with its counts and p-value.

        Among the cutoffs that pass the test, selects the one that maximises bad documents rejected
        minus good documents rejected, taking the middle cutoff on ties. A rule with no positive
        gain, or too few labels to pass the test, gets no cutoff and rejects nothing.
        """
        trials_df = materialize_as_files(self._trials(stats_df, labels))
        n_strata = max(trials_df.select("stratum").distinct().count(), 1)
        total_weight = sum(rule.weight for rule in self.rules)
        share = self._by_rule(lambda rule: F.lit(rule.weight / total_weight))[
            F.col("rule")
        ]
        p_value = lower_tail_p_value(
            F.col("good_lost"), F.col("n_good"), self.risk * F.col("share")
        )
        gain = F.col("bad_caught") - F.col("good_lost")
        valid_df = evaluate_once(
            trials_df.withColumn("share", share), {"p_value": p_value}
        ).filter(
            (F.col("p_value") <= (1 - self.confidence) * F.col("share") / n_strata)
            & (gain > 0)
        )
        metrics = F.struct("cutoff", "n_good", "good_lost", "bad_caught", "p_value")
        return (
            valid_df.withColumn(
                "most", F.max(gain).over(Window.partitionBy("stratum", "rule"))
            )
            .filter(gain == F.col("most"))
            .groupBy("stratum", "rule")
            .agg(F.sort_array(F.collect_list(metrics)).alias("best"))
            .select(
                "stratum",
                "rule",
                F.inline(F.slice("best", F.expr("size(best) div 2 + 1"), 1)),
            )
        )

    def _by_rule(self, value_fn: Callable[[Rule], Column]) -> Column:
        names = F.lit([rule.name for rule in self.rules])
        return F.map_from_arrays(names, F.array(*map(value_fn, self.rules)))

    def _trials(self, stats_df: DataFrame, labels: DataFrame) -> DataFrame:
        """Count the good and bad labelled documents that each cutoff would reject, per stratum."""
        truth_df = (
            labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good")).dropna()
        )
        passed_df = (
            stats_df.filter(~F.col("base_failed")).distinct().select("*", "key.doc_id")
        )

        def build_grid(rule: Rule) -> Column:
            return F.lit(sorted(map(float, rule.cutoffs)))

        def count_exceeded(rule: Rule) -> Column:
            return F.size(
                F.filter(build_grid(rule), lambda cutoff: F.expr(rule.score) > cutoff)
            )

        counts_df = (
            lookup_join(passed_df, truth_df, ["doc_id"], "inner")
            .select(
                "stratum",
                "good",
                F.explode(self._by_rule(count_exceeded)).alias("rule", "exceeded"),
            )
            .groupBy("stratum", "rule", "exceeded")
            .agg(
                F.count_if("good").alias("good"),
                F.count_if(~F.col("good")).alias("bad"),
            )
        )
        is_rejected = (F.col("step") < F.col("exceeded")).cast("int")
        cutoffs = F.posexplode(self._by_rule(build_grid)[F.col("rule")]).alias(
            "step", "cutoff"
        )
        return (
            counts_df.select("*", cutoffs)
            .groupBy("stratum", "rule", "cutoff")
            .agg(
                F.sum("good").alias("n_good"),
                F.sum(F.col("good") * is_rejected).alias("good_lost"),
                F.sum(F.col("bad") * is_rejected).alias("bad_caught"),
            )
        )

    def _verdicts(self, stats_df: DataFrame, cutoffs: DataFrame) -> DataFrame:
        limits_df = cutoffs.groupBy("stratum").agg(
            F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
                "limits"
            )
        )
        failed = {
            rule.name: F.expr(rule.score) > F.col("limits")[rule.name]
            for rule in self.rules
        }
        return (
            broadcast_join_if_small(stats_df, limits_df, ["stratum"], "left")
            .withColumn("failed_rules", labels_where(failed))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        )

    def judge(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """Return `doc_id`, `STATISTICS`, `base_failed`, `kept` and `failed_rules` per input row.

        The full text is evaluated, and null or empty text fails the base rules. Null is its own
        stratum, and a score equal to its cutoff passes. Duplicate rows get the same result and
        count once in calibration. Other columns are ignored, and empty input returns no rows.
        """
        stats_df = self.measure(documents)
        return self._verdicts(stats_df, self.calibrate(stats_df, labels)).select(
            "key.doc_id", *STATISTICS, "base_failed", "kept", "failed_rules"
        )

    def keep(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rows that `judge` marks as `kept`, with all their original columns.

        Cutoffs are calibrated on the labelled documents first. The rules are then applied
        map-side, so no text is shuffled regardless of how many documents are rejected.
        """
        labelled_stats_df = self.measure(
            prefilter_for_batch(labels, documents, ["doc_id"])
        )
        stats_df = self._statistics(documents, F.struct("*").alias("document"))
        results_df = self._verdicts(stats_df, self.calibrate(labelled_stats_df, labels))
        return results_df.filter("kept").select("document.*")
