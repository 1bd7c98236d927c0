"""Tests that the language models match the Kneser-Ney recursion and detect held-out toxic texts."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallydock.llm import kneser_ney, queries, toxicity
from tallydock.llm.kneser_ney import LOG_UNIT, ORDER, SYMBOLS, extract_lowercase_words
from tallydock.llm.toxicity import fit_toxicity, score_toxicity
from tallydock.session import scratch_table
from tallydock.sources.literals import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_words,
    get_physical_plan,
    generate_prose,
    positive_rate_by_label,
    with_conflicting_columns,
)
from tests.support import get_fixture_dir, rows_of, read_table_rows


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def generate_toxic_text(seed: object, n_words: int = 60, word: str = "zorxwick") -> str:
    """Generate prose with a synthetic toxic word every 30 words."""
    return replace_words(
        generate_prose(seed, n_words), *range(3, n_words, 30), word=word
    )


def tokenize_words(text: str) -> list[str]:
    words = extract_lowercase_words(pa.array([text.encode()], pa.binary()))
    return [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]


def char_ngrams(*texts: str) -> list[str]:
    padded = [
        f"{' ' * (ORDER - 1)}{word} "
        for text in texts
        for word in set(tokenize_words(text))
    ]
    return [
        word[start : start + ORDER]
        for word in padded
        for start in range(len(word) - ORDER + 1)
    ]


def test_tokenization_extracts_lowercased_letter_sequences():
    assert tokenize_words(" ab, AB 7 b ÄÑß東𠮷") == ["ab", "ab", "b", "äñß東𠮷"]


def test_probabilities_match_kneser_ney_recursion_and_sum_to_one(spark):
    def smoothed_prob(counts, ngram, backoff, discount=kneser_ney.DISCOUNT):
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        discounted_mass = sum(min(count, discount) for count in context_counts)
        return (
            (max(counts[ngram] - discount, 0) + discounted_mass * backoff)
            / sum(context_counts)
            if context_counts
            else backoff
        )

    def continuation_prob(ngram, higher_order_counts):
        continuations = Counter(other[1:] for other in higher_order_counts)
        return (
            smoothed_prob(
                continuations, ngram, continuation_prob(ngram[1:], continuations)
            )
            if ngram
            else 1 / SYMBOLS
        )

    def non_toxic_prob(ngram):
        return smoothed_prob(
            counts[0], ngram, continuation_prob(ngram[1:], counts[0] + counts[1])
        )

    def toxic_prob(ngram):
        row = log_ratios.get(ngram[:-1])
        return non_toxic_prob(ngram) * np.exp(
            row.by_symbol.get(ngram[-1], row.otherwise) * LOG_UNIT if row else 0
        )

    # The toxic word appears twice in each toxic text but must be counted once per text.
    texts = [
        generate_prose(1, 60),
        *[generate_toxic_text(seed, 40) for seed in range(4)],
    ]
    labels = make_labels_df(spark, [(i, int(i > 0)) for i in range(len(texts))])
    log_ratios = {
        row.context: row
        for row in fit_toxicity(
            corpus(spark, enumerate(texts)), labels
        ).log_ratios.collect()
    }
    counts = [Counter(char_ngrams(texts[0])), Counter(char_ngrams(*texts[1:]))]
    for ngram in char_ngrams(generate_toxic_text(9, 20), "unseen zorxwicked"):
        expected = smoothed_prob(
            counts[1], ngram, non_toxic_prob(ngram), kneser_ney.TOXIC_DISCOUNT
        )
        assert toxic_prob(ngram) == pytest.approx(expected, rel=1e-6, abs=0)
    seen_symbols = {ngram[-1] for ngram in counts[0] + counts[1]}
    for context in {ngram[:-1] for ngram in char_ngrams("zorxwick the unseen")}:
        for model in (non_toxic_prob, toxic_prob):
            unseen_mass = (SYMBOLS - len(seen_symbols)) * model(f"{context}?")
            assert sum(
                model(context + symbol) for symbol in seen_symbols
            ) + unseen_mass == pytest.approx(1)


def test_detects_toxic_words_composed_of_non_toxic_ngrams(spark):
    # The synthetic toxic and non-toxic word pairs have the same n-grams up to order 6.
    def make_text(doc_id):
        return f"{generate_prose(doc_id, 30)} {'zorxwic borxwit' if doc_id % 2 else 'zorxwit borxwic'}"

    documents = corpus(spark, [(i, make_text(i)) for i in range(220)])
    model = fit_toxicity(
        documents, make_labels_df(spark, [(i, i % 2) for i in range(200)])
    )
    scored = score_toxicity(documents.filter("doc_id >= 200"), model).collect()
    assert {row.doc_id: round(row.toxicity) for row in scored} == {
        i: i % 2 for i in range(200, 220)
    }


def test_query_detects_held_out_toxic_documents(spark):
    data_dir = get_fixture_dir("sf0.1")
    positive_rates = positive_rate_by_label(
        queries.toxicity_scores(spark, data_dir).filter("held_out"),
        data_dir,
        "toxic",
        "predicted",
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    data_dir = get_fixture_dir("sf0.001")
    flipped = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])}
        for row in read_table_rows(data_dir, "labels")
    ]
    schema = pq.read_schema(f"{data_dir}/labels.parquet")
    pq.write_table(pa.Table.from_pylist(flipped, schema), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    baseline = rows_of(queries.toxicity_scores(spark, data_dir))
    assert baseline == rows_of(queries.toxicity_scores(spark, str(tmp_path)))
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= 0.5)
        for doc_id, held_out, score, predicted in baseline
    )


@pytest.mark.parametrize("broadcast_labels", [0, 1_000])
def test_scores_edge_case_rows_and_unseen_toxic_word_variants(spark, broadcast_labels):
    texts = [
        generate_toxic_text(i) if i % 5 == 0 else generate_prose(i, 60)
        for i in range(200)
    ] + EDGE_CASE_TEXTS
    labels = [(i, int(i % 5 == 0)) for i in range(len(texts))] * 2 + [
        (None, 1),
        (1, None),
        (999, 1),
    ]
    documents = with_conflicting_columns(
        corpus(spark, [*enumerate(texts), (None, "no id")]), "toxic", "fold"
    )
    model = fit_toxicity(documents, make_labels_df(spark, labels), broadcast_labels)

    eval_texts = [
        generate_toxic_text("new"),
        generate_toxic_text("new", word="ZORXWICKED"),
        generate_toxic_text("new", 6_000),
        generate_prose("new", 50_000),
        *EDGE_CASE_TEXTS,
    ]
    scored = score_toxicity(
        with_conflicting_columns(
            corpus(spark, [(1, text) for text in eval_texts]), "toxicity"
        ),
        model,
    )
    assert [round(row.toxicity) for row in scored.collect()] == [1, 1, 1] + [0] * (
        len(eval_texts) - 3
    )


def test_model_fit_without_labels_predicts_non_toxic(spark):
    documents = corpus(spark, [(1, generate_toxic_text(1)), (2, None)])
    model = fit_toxicity(documents, make_labels_df(spark, []))
    assert all(
        0 < row.toxicity < 0.5 for row in score_toxicity(documents, model).collect()
    )
    assert score_toxicity(documents.limit(0), model).isEmpty()


def test_large_shuffles_are_materialized_separately_without_changing_scores(
    spark, monkeypatch
):
    steps = []

    def spy_scratch_table(df):
        materialized = scratch_table(df)
        steps.append((get_physical_plan(df), materialized.count()))
        return materialized

    for module in (kneser_ney, toxicity):
        monkeypatch.setattr(module, "scratch_table", spy_scratch_table)
    documents = corpus(
        spark,
        [
            (i, generate_toxic_text(i) if i % 2 else generate_prose(i, 60))
            for i in range(60)
        ],
    )
    model = fit_toxicity(
        documents, make_labels_df(spark, [(i, i % 2) for i in range(60)])
    )
    assert not any("Window" in plan and "collect_list" in plan for plan, _ in steps)

    scored = rows_of(score_toxicity(documents.repartition(6), model))
    batch_sizes = [n_rows for plan, n_rows in steps if "FlatMapCoGroupsInArrow" in plan]
    assert sum(batch_sizes) == 60 and max(batch_sizes) < 30
    assert scored == rows_of(score_toxicity(documents.coalesce(1), model))
