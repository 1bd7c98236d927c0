"""Character-level Kneser-Ney language models, one for toxic and one for ordinary text.

Each letter, and the end of the word, is predicted from the previous seven symbols of that word. This
detects variants of an insult not seen in training, even if its syllables are all common. The counts
and the models are sparse Spark tables that grow with the training text. For the smoothing method,
see Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.llm.arrays import TokenizedBatch
from tallydock.operators.joins import lookup_join, union_by_name
from tallydock.session import scratch_table

ORDER = 8
SYMBOLS = sys.maxunicode + 1

DISCOUNT = 0.75
# Toxic texts consist mostly of ordinary words, so n-grams seen in only one or two are treated as noise.
TOXIC_DISCOUNT = 2.0

# Logarithms are stored as fixed-point integers in this unit, so their sums don't depend on row order.
LOG_UNIT = 2.0**-20

# Levels 1 to ORDER are the n-gram orders of the ordinary model; the toxic model is the next level up.
_TOXIC_LEVEL = ORDER + 1
# Words are joined to the model in this many sequential passes, since their n-grams are the largest shuffle.
_PASSES = 3


def extract_lowercase_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize each UTF-8 text into lowercase runs of letters."""
    # Lazily filled lookup table from code point to lowercase letter, or to a space for non-letters.
    symbol_lookup = np.zeros(SYMBOLS, "<u4")

    def normalize_text(text: bytes) -> bytes:
        code_points = np.frombuffer(
            text.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        unseen = np.unique(code_points[symbol_lookup.take(code_points) == 0])
        symbol_lookup[unseen] = [
            ord(char.lower()[0] if char.isalpha() else " ") for char in map(chr, unseen)
        ]
        return symbol_lookup.take(code_points).tobytes().decode("utf-32-le").encode()

    return TokenizedBatch(
        pa.array([normalize_text(text.as_py()) for text in texts], pa.binary())
    )


def word_key() -> Column:
    """Hash ``model`` and ``word`` into a surrogate key, to avoid shuffling long words with each of their n-grams."""
    return F.xxhash64("model", "word").alias("word_key")


def log_ratios(words: DataFrame, n_models: int) -> DataFrame:
    """Compute each symbol's toxic-to-ordinary log-likelihood ratio, per ``model`` and ``context``.

    Each ``word`` has arrays of ``ordinary`` and ``toxic`` counts, with one count per model. The output
    ratios are in ``LOG_UNIT``: a ``by_symbol`` map, and ``otherwise`` as the default for missing symbols.

    All lower orders use continuation counts shared by the two classes. The ordinary model backs off
    to those, and the toxic model, which has far less training text, backs off to the ordinary model.
    If a toxic count is discounted to zero, the ratio is therefore just the context's backoff
    weight. If that holds for every symbol of a context, the ratio is exactly 1 and the row is omitted.
    """
    models = range(n_models)
    count_aggs = [
        F.array(*[F.sum(F.col(name)[model]) for model in models]).alias(name)
        for name in ("ordinary", "toxic")
    ]
    counts = scratch_table(
        words.select(_extract_char_ngrams(), "ordinary", "toxic")
        .groupBy("gram")
        .agg(*count_aggs)
    )
    level_counts = union_by_name(
        scratch_table(_count_continuations(counts, models)),
        counts.select(
            F.lit(ORDER).alias("level"), "gram", F.col("ordinary").alias("n")
        ),
        counts.filter("array_max(toxic) > 0").selectExpr(
            f"{_TOXIC_LEVEL} AS level", "gram", "toxic AS n"
        ),
    ).select("level", *_split_ngram(F.col("gram")), "n")

    toxic_ngrams = counts.filter(F.array_max("toxic") > TOXIC_DISCOUNT)
    steps = toxic_ngrams.selectExpr(
        "gram", f"explode(sequence(1, {_TOXIC_LEVEL})) AS level"
    )
    steps = steps.select("*", *_split_ngram(F.right("gram", "level")))
    discounted_probs = _apply_discount(
        level_counts.join(
            steps.select("level", "context").distinct(), ["level", "context"], "semi"
        ),
        models,
    )
    # Materialize each of the three stages so its shuffle files can be released before the next writes its own.
    step_probs = lookup_join(
        steps,
        scratch_table(discounted_probs),
        ["level", "context", "symbol"],
        hint="merge",
    )
    backoff_chains = (
        scratch_table(step_probs.select("gram", "level", "own", "freed"))
        .groupBy("gram")
        .agg(
            F.sort_array(F.collect_list(F.struct("level", "own", "freed"))).alias(
                "steps"
            )
        )
        .select(
            *_split_ngram(F.col("gram")),
            "steps",
            F.explode(F.lit(list(models))).alias("model"),
        )
    )

    def interpolate(backoff_prob: Column, step: Column) -> Column:
        return (
            step["own"][F.col("model")] + step["freed"][F.col("model")] * backoff_prob
        )

    def to_log_units(ratio: Column) -> Column:
        return F.rint(F.log(ratio) / LOG_UNIT).cast("int")

    ordinary_prob = F.aggregate(
        F.slice("steps", 1, ORDER), F.lit(1 / SYMBOLS), interpolate
    )
    toxic_step = F.col("steps")[ORDER]
    entry = F.struct(
        "symbol", to_log_units(interpolate(ordinary_prob, toxic_step) / ordinary_prob)
    )
    return backoff_chains.groupBy("model", "context").agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_symbol"),
        F.max(to_log_units(toxic_step["freed"][F.col("model")])).alias("otherwise"),
    )


def compute_word_log_ratios(words: DataFrame, ratios: DataFrame) -> DataFrame:
    """Return the ``log_ratio`` per distinct ``model`` and ``word``, keyed by :func:`word_key`. A missing row means 0."""
    words = scratch_table(words.select("model", "word").distinct()).withColumn(
        "word_key", word_key()
    )
    stem_log_ratio = F.coalesce(F.try_element_at("by_symbol", "symbol"), "otherwise")
    # An insult can take any ordinary suffix, which must not cancel out its stem's score. Once the context
    # no longer includes the start of the word, toxic words use an equal mixture of the two models.
    suffix_log_ratio = F.rint(
        F.log((1 + F.exp(stem_log_ratio * LOG_UNIT)) / 2) / LOG_UNIT
    ).cast("int")
    ngram_log_ratio = F.when(
        F.col("context").startswith(" "), stem_log_ratio
    ).otherwise(suffix_log_ratio)

    def score_bucket(bucket: int) -> DataFrame:
        ngrams = words.filter(F.pmod("word_key", _PASSES) == bucket).select(
            "model", "word_key", _extract_char_ngrams()
        )
        ngrams = ngrams.select("model", "word_key", *_split_ngram(F.col("gram")))
        matched = lookup_join(
            ngrams, ratios, ["model", "context"], "inner", hint="shuffle_hash"
        )
        return scratch_table(
            matched.groupBy("word_key").agg(F.sum(ngram_log_ratio).alias("log_ratio"))
        )

    return union_by_name(*map(score_bucket, range(_PASSES)))


def _extract_char_ngrams() -> Column:
    """Explode ``word`` into one space-padded ``gram`` per letter, plus one for the end of the word."""
    padded = F.concat(F.lit(" " * (ORDER - 1)), "word", F.lit(" "))
    return F.explode(F.regexp_extract_all(padded, F.lit(f"(?=(.{{{ORDER}}}))"))).alias(
        "gram"
    )


def _split_ngram(ngram: Column) -> tuple[Column, Column]:
    return F.left(ngram, F.length(ngram) - 1).alias("context"), F.right(
        ngram, F.lit(1)
    ).alias("symbol")


def _count_continuations(counts: DataFrame, models: range) -> DataFrame:
    """Count the distinct symbols that precede each lower-order n-gram, per model."""
    suffixes = F.array(
        *[F.right("gram", F.lit(length)) for length in range(2, ORDER + 1)]
    )
    model_bitmask = sum(
        F.expr(f"if(ordinary[{model}] + toxic[{model}] > 0, {1 << model}, 0)")
        for model in models
    )
    return (
        counts.select("gram", model_bitmask.alias("seen_by"))
        .select(F.explode(suffixes).alias("longer"), "seen_by")
        .groupBy("longer")
        .agg(F.bit_or("seen_by").alias("seen_by"))
        .groupBy(F.expr("substring(longer, 2) AS gram"))
        .agg(
            F.array(
                *[F.sum(F.getbit("seen_by", F.lit(model))) for model in models]
            ).alias("n")
        )
        .withColumn("level", F.length("gram"))
    )


def _apply_discount(level_counts: DataFrame, models: range) -> DataFrame:
    """Compute each symbol's discounted probability (``own``) and its context's backoff weight (``freed``), per model."""
    context_window = Window.partitionBy("level", "context")
    discount = F.when(F.col("level") == _TOXIC_LEVEL, TOXIC_DISCOUNT).otherwise(
        DISCOUNT
    )
    probs, backoff_weights = [], []
    for count in (F.col("n")[model] for model in models):
        discounted = F.greatest(count - discount, F.lit(0.0))
        total = F.greatest(F.sum(count).over(context_window), F.lit(1))
        probs.append(discounted / total)
        backoff_weights.append(1 - F.sum(discounted).over(context_window) / total)
    return level_counts.select(
        "level",
        "context",
        "symbol",
        F.array(*probs).alias("own"),
        F.array(*backoff_weights).alias("freed"),
    )
