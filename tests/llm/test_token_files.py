"""Tests that tokens read back from token files match the tokenizer's output for each full text."""

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tallydock.llm import queries
from tallydock.llm.encoding import Encoder
from tallydock.llm.token_files import (
    TokenFile,
    digest_token_files,
    read_manifest,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_fixture_dir, read_table_rows


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts, name: str = queries.TOKENIZER_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def compute_token_checksums(rows, end_id: int = 1) -> list[tuple]:
    encoded = [
        np.array([*ids, end_id], "<u4")
        for ids in encode_texts(text for _, text in rows)
    ]
    starts = itertools.accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(rows, starts, encoded)
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer_when_cache_overflows(name, by_word):
    rng = random.Random(1)
    encoder = Encoder(tokenizer_path(name), cache_bytes=2_000)
    pieces = [
        *" \t\n\r\x0b\x0c\x1c\xa0\x85 ́'sΣİé1.",
        "'ll",
        "the",
        "東",
        "😀",
        "<|endoftext|>",
    ]
    assert encoder.works_by_word == by_word
    for batch in range(10):
        # Later batches include the encoder's internal word separator.
        pieces += ["\x01"] * (batch == 7)
        texts = [
            *EDGE_CASE_TEXTS[1:],
            *["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(100)],
        ]
        ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
        assert [
            ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
        ] == encode_texts(texts, name)


def test_query_reads_back_all_documents_in_order(spark):
    data_dir = get_fixture_dir("sf0.001")
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    )
    assert_rows(queries.token_digests(spark, data_dir), compute_token_checksums(rows))


@pytest.mark.parametrize(("length", "end_id"), [(1, 1), (64, 70_000)])
def test_edge_case_rows_round_trip(spark, tmp_path, monkeypatch, length, end_id):
    monkeypatch.setattr("tallydock.llm.token_files._CHUNK_BYTES", 600)
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, '" "'),
        (20, '" "'),
        (21, generate_prose(1, 20_000)),
        (2**40, "last"),
    ]
    documents = with_conflicting_columns(corpus(spark, rows[::-1]), "start")
    output_dir = tmp_path / "odd name%20"
    write_token_files(documents, str(output_dir), tokenizer_path(), end_id, length)
    assert_rows(
        digest_token_files(spark, str(output_dir)).drop("file"),
        compute_token_checksums(rows, end_id),
    )

    token_stream = []
    for path in sorted(output_dir.glob("*.arrows")):
        for ids, mask in TokenFile(str(path)):
            assert len(ids) == len(mask) == length
            token_stream += ids[: mask.true_count].tolist()
    assert token_stream == [
        token
        for ids in encode_texts(text for _, text in rows)
        for token in [*ids, end_id]
    ]


def test_token_file_is_read_zero_copy_and_never_overwritten(spark, tmp_path):
    documents = corpus(spark, [(1, generate_prose(1, 5_000))])
    write_token_files(documents, str(tmp_path), tokenizer_path(), 1, 128)
    with pytest.raises(FileExistsError):
        write_token_files(documents, str(tmp_path), tokenizer_path(), 1)

    [path], allocated_before = tmp_path.glob("*.arrows"), pa.total_allocated_bytes()
    ids, _ = TokenFile(str(path))[70]
    assert pa.total_allocated_bytes() <= allocated_before and not ids.flags.owndata
    assert (
        ids.tolist() == encode_texts([generate_prose(1, 5_000)])[0][70 * 128 : 71 * 128]
    )


def test_truncated_token_file_raises(spark, tmp_path):
    write_token_files(
        corpus(spark, [(1, "some words")]), str(tmp_path), tokenizer_path(), 1
    )
    [path] = tmp_path.glob("*.arrows")
    path.write_bytes(pa.ipc.open_stream(path.read_bytes()).schema.serialize())
    with pytest.raises(PySparkException, match="the manifest lists 3"):
        digest_token_files(spark, str(tmp_path)).collect()


def test_empty_corpus_writes_no_token_files(spark, tmp_path):
    write_token_files(corpus(spark, []), str(tmp_path), tokenizer_path(), 1)
    assert (
        read_manifest(spark, str(tmp_path)).isEmpty()
        and digest_token_files(spark, str(tmp_path)).isEmpty()
    )
