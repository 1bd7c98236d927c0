"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from tallydock.llm.corpus import SCHEMAS
from tallydock.sources.literals import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, replace_words, generate_prose
from tests.support import rows_of


def write_corpus(spark, data_dir, **tables) -> str:
    for name in ("documents", "benchmark"):
        create_local_df(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_drops_bad_documents_at_expected_stage_and_encodes_clean_ones(spark, tmp_path):
    benchmark_text = generate_prose("item", 25)
    clean = {i: generate_prose(i, 100) for i in range(12)}
    injected = {
        20: clean[0],
        21: replace_words(clean[1], 50),
        30: f"{generate_prose(30, 80)} {replace_words(benchmark_text, 8, 17)}",
    }
    low_quality = dict(enumerate([*EDGE_CASE_TEXTS, "spam " * 50], 40))
    rows = [
        (doc_id, text, None, ("a", None)[doc_id % 2], None)
        for doc_id, text in (clean | injected | low_quality).items()
    ]
    result = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, tmp_path, documents=rows + rows[:1], benchmark=[(1, benchmark_text)]
        ),
    )

    output_dir = Path(urlparse(result.inputFiles()[0]).path).parents[1]
    stage_outputs = [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    filtered, deduplicated, decontaminated, mixed = map(rows_of, stage_outputs[:-1])
    assert filtered == Counter(rows[:15] + rows[:1])
    assert deduplicated == Counter(rows[:12] + rows[14:15])
    assert decontaminated == Counter(rows[:12])
    # The first source's weight asks for more than twice its size, so the null source gets the remainder.
    assert mixed == Counter(rows[:12] + rows[:12:2])
    assert [row.doc_id for row in result.orderBy("start").collect()] == sorted(
        row[0] for row in mixed.elements()
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
