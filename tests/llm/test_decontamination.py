"""Tests that spaced-seed matching finds exactly the same overlaps as a brute-force sliding-window search."""

import itertools
import random
import re

import pytest

from tallydock.llm import queries
from tallydock.llm.decontamination import (
    SeedFamily,
    drop_contaminated,
    flag_contamination,
)
from tallydock.sources.literals import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_words,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_fixture_dir, rows_of, read_table_rows


def benchmark(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def token_ngrams(text, width):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(*[tokens[offset:] for offset in range(width)]))


def has_ngram_overlap(text, item):
    width = min(len(token_ngrams(item, 1)), 13)
    pairs = itertools.product(
        token_ngrams(f"beyond beyond {text} beyond beyond", width),
        token_ngrams(item, width),
    )
    max_mismatches = {10: 1, 11: 1, 12: 1, 13: 2}.get(width, 0)
    return width >= 7 and any(
        sum(map(str.__ne__, *pair)) <= max_mismatches for pair in pairs
    )


@pytest.mark.parametrize("broadcast_seeds", [0, 10_000])
def test_overlaps_match_brute_force(spark, broadcast_seeds):
    rng = random.Random(1)
    items = [
        generate_prose(f"item {length}", length) for length in (6, 7, 12, 13, 14, 30)
    ] + [None, ""]
    texts = [
        replace_words(items[3], *positions)
        for count in (2, 3)
        for positions in itertools.combinations(range(13), count)
    ]
    for i in range(200):
        words = replace_words(
            rng.choice(items[:6]), *rng.sample(range(30), rng.randrange(8))
        ).split()
        passage = rng.choice([" ", ",\n", " -- "]).join(
            words[rng.choice([0, 0, 1, 5]) :]
        )
        texts.append(
            f"{generate_prose(i, i % 9)} {passage.upper()} {generate_prose(-i, i % 4)}"
        )
    texts += EDGE_CASE_TEXTS

    expected_matches = [
        tuple(
            item_id
            for item_id, item in enumerate(items)
            if has_ngram_overlap(text, item)
        )
        for text in texts
    ]
    assert {item_id for item_ids in expected_matches for item_id in item_ids} == {
        1,
        2,
        3,
        4,
        5,
    }
    documents, items = corpus(spark, enumerate(texts)), benchmark(
        spark, enumerate(items)
    )
    flagged_df = flag_contamination(
        documents, items, broadcast_seeds=broadcast_seeds
    ).drop("text")
    assert_rows(
        flagged_df,
        [
            (doc_id, bool(item_ids), item_ids)
            for doc_id, item_ids in enumerate(expected_matches)
        ],
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(flagged_df)
    )


@pytest.mark.parametrize("broadcast_seeds", [0, 10_000])
def test_lists_all_items_sharing_a_passage(spark, broadcast_seeds):
    passage = generate_prose("passage", 50)
    duplicate_text = generate_prose("copied", 20)
    items = [
        (1, duplicate_text),
        (2, duplicate_text),
        (None, duplicate_text),
        (3, f"{generate_prose(3, 9)} {passage}"),
        (4, f"{passage} {generate_prose(4, 9)}"),
    ]
    documents = corpus(
        spark,
        [(1, duplicate_text), (2, " ".join(passage.split()[15:30])), (3, "clean")],
    )
    flagged_df = flag_contamination(
        documents, benchmark(spark, items), broadcast_seeds=broadcast_seeds
    )
    assert_rows(
        flagged_df.drop("text"), [(1, True, (1, 2)), (2, True, (3, 4)), (3, False, ())]
    )


def test_short_items_allow_one_mismatch_but_not_two(spark):
    items = {
        length: generate_prose(f"item {length}", length) for length in (10, 11, 12)
    }
    cases = [
        (replace_words(item, *positions), (length,) if count == 1 else ())
        for length, item in items.items()
        for count in (1, 2)
        for positions in itertools.combinations(range(length), count)
    ]
    documents = corpus(
        spark,
        [(doc_id, f"before {text} after") for doc_id, (text, _) in enumerate(cases)],
    )
    flagged_df = flag_contamination(documents, benchmark(spark, items.items())).drop(
        "text"
    )
    assert_rows(
        flagged_df,
        [
            (doc_id, bool(item_ids), item_ids)
            for doc_id, (_, item_ids) in enumerate(cases)
        ],
    )


def test_benchmark_overlaps_flags_documents_with_shared_ngrams(spark):
    data_dir = get_fixture_dir("sf0.01")
    benchmark_ngrams = {
        ngram
        for item in read_table_rows(data_dir, "benchmark")
        for ngram in token_ngrams(item["text"], 13)
    }
    documents = read_table_rows(data_dir, "documents")
    expected = [
        (row["doc_id"], not benchmark_ngrams.isdisjoint(token_ngrams(row["text"], 13)))
        for row in documents
    ]
    assert any(flag for _, flag in expected)
    assert_rows(queries.benchmark_overlaps(spark, data_dir).drop("item_ids"), expected)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedFamily(masks=("1111111",))
    with pytest.raises(ValueError, match="miss a window of 9 tokens"):
        SeedFamily(short_window=9)


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    item = generate_prose("item", 20)
    clean_rows = [(1, "clean"), (1, "clean"), (None, "clean"), (2, None)]
    rows = [
        *clean_rows,
        (1, item),
        (None, item),
        (3, f"{generate_prose(1, 50_000)} {item}"),
    ]
    documents = with_conflicting_columns(
        corpus(spark, rows), "contaminated", "seed", "tokens"
    )
    clean_df = drop_contaminated(
        documents,
        with_conflicting_columns(benchmark(spark, [(None, item)] * 2), "seed"),
    )
    assert clean_df.columns == documents.columns
    assert_rows(
        clean_df.select("doc_id", "text", "contaminated"),
        [(*row, "mine") for row in clean_rows],
    )
    assert rows_of(
        flag_contamination(documents, benchmark(spark, [])), "contaminated"
    ) == {(False,): len(rows)}
    assert drop_contaminated(
        documents.limit(0), benchmark(spark, [(1, item)])
    ).isEmpty()
