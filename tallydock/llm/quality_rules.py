"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

The rules follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training
Gopher" (2021), appendix A. Nothing is shuffled, and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.corpus import bind_once, text_or_empty, split_words

# Common function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las lo los no para por que se su un una y
    """.split())
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10


@dataclass(frozen=True)
class QualityRule:
    """Bounds on ``count``, or on ``count`` as a percentage of ``per`` if that is set.

    Both name counts from :func:`evaluate_quality_rules`. Ratios are less reliable below ``from_words`` words,
    so only the looser ``short_at_least`` and ``short_at_most`` apply there, and neither applies below ``MIN_WORDS``.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0
    short_at_least: float | None = None
    short_at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        # Cross-multiply to keep integer thresholds exact and avoid division by zero.
        value, denominator = (
            (counts[self.count] * 100, counts[self.per])
            if self.per
            else (counts[self.count], F.lit(1))
        )

        def is_out_of_bounds(lower: float | None, upper: float | None) -> Column:
            too_low = F.lit(False) if lower is None else value < denominator * lower
            too_high = F.lit(False) if upper is None else value > denominator * upper
            return too_low | too_high

        short_text_violation = (counts["n_words"] >= MIN_WORDS) & is_out_of_bounds(
            self.short_at_least, self.short_at_most
        )
        return F.when(
            counts["n_words"] >= self.from_words,
            is_out_of_bounds(self.at_least, self.at_most),
        ).otherwise(short_text_violation)


# Rules that apply regardless of language or content type.
BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=MIN_WORDS),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=20),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule(
        "word_length",
        "word_chars",
        per="n_words",
        at_least=300,
        at_most=1200,
        from_words=20,
        short_at_least=150,
        short_at_most=2400,
    ),
    QualityRule(
        "symbols",
        "n_symbols",
        per="n_words",
        at_most=10,
        from_words=20,
        short_at_most=30,
    ),
    QualityRule(
        "few_letters", "n_non_letters", per="word_chars", at_most=40, from_words=30
    ),
    QualityRule(
        "capitals",
        "n_capitals",
        per="word_chars",
        at_most=40,
        from_words=20,
        short_at_most=60,
    ),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", at_least=3, from_words=50
    ),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=40),
    QualityRule("short_lines", "n_lines", per="n_words", at_most=40, from_words=50),
)


def evaluate_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add counts for each ``text``, the names of its ``failed_rules``, and ``kept``, which is true if none failed.

    Words are separated by ASCII whitespace. The counts are:

    - ``n_words``, and ``n_stop_words``, matched as listed or capitalised;
    - ``word_chars``, the code points in words, and among them ``n_symbols``, ``n_capitals`` and ``n_non_letters``;
    - ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that duplicate an earlier line;
    - ``n_repeat_words``, the words covered by 5-grams that occur more than once.

    Null text is treated as empty: all counts are 0. Each row is evaluated independently on its full text, so
    duplicate rows get the same result. Existing columns are preserved unless an output column has the same name.
    """

    def apply_rules(counts: Column) -> Column:
        failed_rules = F.array_compact(
            F.array(*[F.when(rule.is_broken(counts), rule.name) for rule in rules])
        )
        return counts.withField(
            "failed_rules", failed_rules.cast("array<string>")
        ).withField("kept", F.size(failed_rules) == 0)

    text = text_or_empty()
    evaluation = bind_once(
        bind_once(
            split_words(text),
            lambda words: _compute_text_stats(text, words, stop_words),
        ),
        apply_rules,
    )
    # As a generator, the expression is evaluated once per row, regardless of downstream filters.
    output_columns = F.inline(F.array(evaluation))
    return documents.drop(*documents.select(output_columns).columns).select(
        "*", output_columns
    )


def drop_low_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality_rules`, with their columns unchanged."""
    nested = documents.select("text", F.struct("*").alias("document"))
    return evaluate_quality_rules(nested, rules).filter("kept").select("document.*")


def _compute_text_stats(
    text: Column, words: Column, stop_words: Collection[str]
) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, char_class, ""))

    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})

    def build_stats(lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars(f"[{SYMBOLS}]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": count_chars(r"[^\p{L}\p{M}\s]"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    return bind_once(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")), build_stats
    )


def _count_repeated_words(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    ngrams_expr = F.transform(
        start_words,
        lambda _, i: F.concat_ws(
            " ", *[words[i + offset] for offset in range(REPEAT_WINDOW)]
        ),
    )

    def count_duplicate_ngram_words(ngrams: Column) -> Column:
        # Fast path: most texts have no duplicate n-grams, which a hash set detects without sorting.
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            bind_once(_find_duplicate_positions(ngrams), _count_covered_words)
        )

    return bind_once(ngrams_expr, count_duplicate_ngram_words)


def _find_duplicate_positions(values: Column) -> Column:
    """Return the positions of values that occur more than once, in ascending order."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["value"].isin(
                F.get(sorted_entries, i - 1)["value"],
                F.get(sorted_entries, i + 1)["value"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["position"])

    entries = F.transform(
        values, lambda value, i: F.struct(value.alias("value"), i.alias("position"))
    )
    return bind_once(F.sort_array(entries), find_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)
