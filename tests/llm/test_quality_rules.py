"""Tests that text counts match the reference SQL and each rule rejects synthetic low-quality text."""

import re

import pyarrow.parquet as pq

from tallydock.llm import queries
from tallydock.llm.quality_rules import (
    PROSE_RULES,
    QualityRule,
    drop_low_quality,
    evaluate_quality_rules,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_fixture_dir, rows_of, fetch_sql_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_query_matches_sql_counts_and_keeps_good_documents(spark):
    data_dir = get_fixture_dir("sf0.01")
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    }
    result = queries.rule_verdicts(spark, data_dir)
    assert_rows(
        result.select(*COUNT_COLUMNS, "base_failed"),
        fetch_sql_rows(data_dir, "FROM {{base_rule_counts}}", **tables),
    )
    accuracy_sql = "SELECT avg((kept = (quality = 1))::INT) FROM result JOIN labels USING (doc_id) WHERE NOT base_failed"
    assert (
        fetch_sql_rows(data_dir, accuracy_sql, result=result.toArrow(), **tables)[0][0]
        > 0.99
    )


def test_edge_case_counts_match_reference_sql(spark, tmp_path):
    repeats = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "a b\tc d e\na  b c d e f",
    ]
    repeats += ["x\n\n \nx\nx \n \nx\r\n"]
    documents = corpus(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repeats,
                "#*$%&|<>@",
                f"{generate_prose(1, 900)} {generate_prose(1, 300)}",
            ]
        ),
    )
    expected = fetch_sql_rows(
        tmp_path, "FROM {{base_rule_counts}}", documents=documents.toArrow()
    )
    assert_rows(
        evaluate_quality_rules(documents).select(*COUNT_COLUMNS),
        [row[:-1] for row in expected],
    )


def test_long_text_is_counted_without_truncation(spark):
    evaluated = evaluate_quality_rules(
        corpus(spark, [(1, f"{generate_prose(1, 100_000)} {generate_prose(1, 7)}")])
    )
    assert_rows(
        evaluated.filter("kept").select("n_words", "n_repeat_words"), [(100_007, 14)]
    )


def test_each_rule_rejects_violating_text(spark):
    words = generate_prose(1, 60).split()
    failing_text_by_rule = {
        "too_short": generate_prose(1, 9),
        "repeated_phrases": f"{generate_prose(1, 60)} {generate_prose(1, 7)}",
        "word_length": " ".join(word * 5 for word in words),
        "symbols": " | ".join(words),
        "few_letters": " ".join(f"{word} 1234567" for word in words),
        "capitals": generate_prose(1, 60).upper(),
        "few_stop_words": " ".join(words[::2] + generate_prose(2, 60).split()[::2]),
        "repeated_lines": generate_prose(1, 60) + "\nMenu\nMenu\nMenu",
        "short_lines": "\n".join(words),
    }
    assert failing_text_by_rule.keys() == {rule.name for rule in PROSE_RULES}
    documents = corpus(
        spark,
        [(1, text, name) for name, text in failing_text_by_rule.items()],
        "name string",
    )
    for name, failed_rules, is_kept in rows_of(
        evaluate_quality_rules(documents), "name", "failed_rules", "kept"
    ):
        assert name in failed_rules and not is_kept


def test_short_texts_have_wider_bounds_but_no_exemption(spark):
    expected = {
        f"{generate_prose(1, 10)}$%&": (),
        f"{generate_prose(1, 10)}$%&#": ("symbols",),
        f"{generate_prose(1, 20)}$%&": ("symbols",),
    }
    expected[f"{generate_prose(1, 5).upper()} {generate_prose(2, 5)}"] = ()
    for text in (generate_prose(1, 10), generate_prose(1, 19)):
        expected[text.replace(" ", "&&& ")] = ("symbols",)
        expected[text.upper()] = ("capitals",)
        expected[" ".join(word * 9 for word in text.split())] = ("word_length",)
    assert_rows(
        evaluate_quality_rules(corpus(spark, enumerate(expected))).select(
            "text", "failed_rules"
        ),
        expected.items(),
    )


def test_thresholds_are_inclusive_and_configurable(spark):
    texts = [
        generate_prose(1, 10),
        f"{generate_prose(1, 45)} {generate_prose(1, 5)}",
        f"{generate_prose(1, 44)} {generate_prose(1, 5)}",
    ]
    documents = corpus(spark, enumerate(texts))
    assert_rows(drop_low_quality(documents).select("doc_id"), [(0,), (1,)])
    assert_rows(
        drop_low_quality(
            documents, [QualityRule("long", "n_words", at_most=49)]
        ).select("doc_id"),
        [(0,), (2,)],
    )
    assert drop_low_quality(documents, []).count() == 3


def test_preserves_rows_and_columns_without_shuffle_or_python_udfs(spark):
    rows = [
        (None, generate_prose(1, 30)),
        (1, generate_prose(2, 30)),
        (1, generate_prose(2, 30)),
        (2, None),
    ]
    documents = with_conflicting_columns(corpus(spark, rows), "KEPT", "n_words")
    filtered = drop_low_quality(documents)
    assert filtered.columns == documents.columns
    assert rows_of(filtered) == rows_of(documents.filter("text IS NOT NULL"))
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(filtered))
    assert_rows(
        evaluate_quality_rules(documents).select("n_words", "kept"),
        [(30, True)] * 3 + [(0, False)],
    )
    assert evaluate_quality_rules(documents.limit(0)).isEmpty()
