"""Near-duplicate detection by LSH banding of SetSketch registers, verified on the full shingle sets.

A bucket contains the documents that match on one band of registers. A skewed bucket may hold a third
of the corpus, so its members are never collected or compared all-pairs:

1. Documents with identical shingle sets are reduced to one representative.
2. Each member of a bucket is compared only with the bucket's smallest id. This resolves any bucket
   whose members turn out to be connected, regardless of its size.
3. Members of the remaining buckets usually share just a passage. They are searched exactly, using the
   prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate
   Detection" (2008): first against the most central document containing each rare shingle, then against
   any candidate that could still link two different components.

Every comparison first estimates the similarity from the two sketches, and fetches the texts only if
the pair could still meet the threshold.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm import set_sketch
from tallydock.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    flatten_binary,
    lengths_to_offsets,
)
from tallydock.llm.corpus import ROW_KEY, text_bytes, text_key
from tallydock.llm.set_sketch import REGISTER_TYPE, N_REGISTERS
from tallydock.llm.shingles import hash_shingles, shingle_set
from tallydock.llm.transport import map_batches
from tallydock.operators.components import find_connected_components
from tallydock.operators.joins import semi_join, lookup_join, union_by_name
from tallydock.session import scratch_table

# Maximum probability that a pair at the threshold shares no band. The widest band within this bound is used.
MISS_PROBABILITY = 1e-6

_SKETCH_SCHEMA = (
    "doc_id bigint, text_key bigint, n_shingles bigint, digest binary, registers binary"
)
_PAIR_SCHEMA = "low bigint, high bigint"
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``shingle_words``-word shingles have at least ``percent``% Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 20 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be 20 to 100 percent."
            )

    @property
    def band_width(self) -> int:
        def miss_probability(width: int) -> float:
            return (1 - (self.percent / 100) ** width) ** (N_REGISTERS // width)

        return max(
            width
            for width in range(1, N_REGISTERS + 1)
            if miss_probability(width) <= MISS_PROBABILITY
        )


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Matching documents form connected components. ``component_id`` is the smallest id in the component, and that
    document is kept. There are no false matches. A pair at the threshold is missed with probability at most about
    ``MISS_PROBABILITY``, and more similar pairs far less often. See ``shingles`` for how full texts become sets.

    Null or empty texts have no shingles and never match. Rows with a null id never match, have no
    component, and are kept. Rows that share an id are treated as one document with the matches
    of all their texts. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), text_key(), text_bytes())
    sketches = scratch_table(
        map_batches(
            texts, functools.partial(_sketch_batches, similarity), _SKETCH_SCHEMA
        )
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representative_ids = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first_id")
    )
    with_representative = lookup_join(valid_sketches, representative_ids, ["digest"])
    representatives = with_representative.filter("doc_id <=> first_id")
    identical_set_edges = with_representative.selectExpr(
        "first_id AS low", "doc_id AS high"
    )

    members = scratch_table(_bucket_members(representatives, similarity.band_width))
    candidate_ids = members.select("doc_id").distinct()
    verifier = _CandidateVerifier(
        scratch_table(
            semi_join(
                valid_sketches.select("doc_id", "n_shingles", "registers"),
                candidate_ids,
            )
        ),
        scratch_table(semi_join(texts.select("doc_id", "bytes"), candidate_ids)),
        similarity,
    )
    edges = verifier.links(members.select("leader", "doc_id"))

    unresolved = _filter_multi_label_groups(
        _add_component_labels(members.filter("n_members > 2"), edges), "bucket"
    )
    postings = scratch_table(
        _find_rare_shingles(
            semi_join(verifier.texts, unresolved.select("doc_id").distinct()),
            similarity,
        )
    )
    edges = union_by_name(
        identical_set_edges,
        edges,
        verifier.links(_generate_star_pairs(_add_component_labels(postings, edges))),
    )
    components = find_connected_components(edges).toDF("high", "low")
    cross_component_edges = verifier.links(
        _generate_cross_component_pairs(_add_component_labels(postings, components))
    )
    if not cross_component_edges.isEmpty():
        components = find_connected_components(
            union_by_name(components, cross_component_edges)
        ).toDF("high", "low")

    labeled = _add_component_labels(sketches.select(*ROW_KEY, "n_shingles"), components)
    return labeled.withColumnRenamed("label", "component_id").withColumn(
        "kept", F.expr("doc_id <=> component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` marks as ``kept``, preserving the input columns.

    Rows with the same id and text are deduplicated.
    """
    retained_keys = (
        cluster_near_duplicates(documents, similarity)
        .filter("kept")
        .select(F.struct(*ROW_KEY).alias("row"))
    )
    join_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_key()
    ).alias("row")
    packed = documents.select(join_key, F.struct("*").alias("document"))
    return (
        packed.dropDuplicates(["row"])
        .join(retained_keys, "row", "left_semi")
        .select("document.*")
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidate pairs using the sketches and texts of documents that share a bucket with another."""

    sketches: DataFrame
    texts: DataFrame
    similarity: SimilarityConfig

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return the pairs in the two-column ``candidates`` that meet the threshold, as ``low`` and ``high`` ids."""
        id_columns = candidates.columns
        pairs = candidates.select(
            F.least(*id_columns).alias("low"), F.greatest(*id_columns).alias("high")
        )
        pairs = scratch_table(pairs.filter("low != high").distinct())
        if pairs.isEmpty():
            return pairs
        # Avoid broadcasting the texts: both filters would run in one task, keeping two Python workers per core.
        for table, hint, pair_filter in (
            (self.sketches, None, _filter_pairs_by_sketch),
            (self.texts, "merge", _verify_pairs),
        ):
            for side in ("high", "low"):
                renamed = table.toDF(
                    side, *[f"{side}_{name}" for name in table.columns[1:]]
                )
                pairs = lookup_join(pairs, renamed, [side], hint=hint)
            pairs = map_batches(
                pairs, functools.partial(pair_filter, self.similarity), _PAIR_SCHEMA
            )
        return scratch_table(pairs)


def _bucket_members(sketches: DataFrame, band_width: int) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``leader`` and ``n_members`` for LSH buckets with more than one member."""
    n_bytes = band_width * REGISTER_TYPE.itemsize
    bands = sketches.selectExpr(
        "doc_id",
        "registers",
        f"explode(sequence(0, {N_REGISTERS // band_width - 1})) AS band",
    )
    bands = bands.selectExpr(
        f"xxhash64(band, substr(registers, band * {n_bytes} + 1, {n_bytes})) AS bucket",
        "doc_id",
    )
    buckets = bands.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n_members")
    )
    return lookup_join(bands, buckets.filter("n_members > 1"), ["bucket"], "inner")


def _add_component_labels(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``label``, the smallest id among ``doc_id`` and its neighbors. Rows with the same label are connected."""
    labels = edges.groupBy(F.col("high").alias("doc_id")).agg(
        F.min("low").alias("label")
    )
    return lookup_join(rows, labels, ["doc_id"]).withColumn(
        "label", F.coalesce("label", "doc_id")
    )


def _filter_multi_label_groups(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` has more than one distinct label."""
    return semi_join(
        rows,
        rows.groupBy(key)
        .agg(F.expr("min(label) != max(label) AS mixed"))
        .filter("mixed")
        .select(key),
    )


def _find_rare_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Apply the prefix filter: keep the shingles that could be the rarest one a document shares with a match.

    Returns postings of ``shingle``, ``doc_id``, the document's set ``size``, and ``reach``: the largest
    candidate set size for which this shingle and all more frequent ones would provide enough overlap.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, _CHUNK_BYTES):
            hashes, sizes = hash_shingles(chunk["bytes"], similarity.shingle_words)
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
            yield pa.record_batch(
                {
                    "shingle": hashes.view(np.int64),
                    "doc_id": doc_ids,
                    "size": sizes.repeat(sizes),
                }
            )

    shingles = map_batches(
        texts, explode_shingles, "shingle bigint, doc_id bigint, size bigint"
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    max_overlap_sql = "bigint(row_number() OVER (PARTITION BY doc_id ORDER BY n_holders DESC, shingle))"
    percent = similarity.percent
    return (
        lookup_join(shingles, shared_shingles, ["shingle"], "inner")
        .selectExpr("*", f"{max_overlap_sql} AS rest")
        .filter(f"100 * rest >= {percent} * size")
        .selectExpr(
            "shingle",
            "doc_id",
            "size",
            f"{100 + percent} * rest div {percent} - size AS reach",
        )
    )


def _generate_star_pairs(postings: DataFrame) -> DataFrame:
    """Pair each shingle's documents with the one that has the least unique content, unless already connected."""
    central_doc = F.max(
        F.struct(F.expr("reach - size"), "doc_id", "size", "reach", "label")
    ).alias("central")
    paired = lookup_join(
        postings, postings.groupBy("shingle").agg(central_doc), ["shingle"]
    )
    is_candidate = (
        "label != central.label AND size <= central.reach AND central.size <= reach"
    )
    return paired.selectExpr(
        f"coalesce(if({is_candidate}, central.doc_id, NULL), doc_id) AS central_id",
        "doc_id",
    )


def _generate_cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Pair documents from different components that share a shingle and have sizes within each other's ``reach``."""
    per_component = postings.groupBy("shingle", "label").agg(
        F.count("*").alias("n"), F.min("size").alias("size")
    )
    shingle_stats = per_component.groupBy("shingle").agg(
        F.expr("max(struct(n, label)).label AS main_label"),
        F.min("size").alias("least_size"),
        F.count("*").alias("n"),
    )
    postings = lookup_join(
        postings, shingle_stats.filter("n > 1"), ["shingle"], "inner"
    ).filter("reach >= coalesce(least_size, 0)")
    # Probe only with documents outside the largest component, so a large cluster generates no internal pairs.
    probe_postings = postings.filter("NOT label <=> main_label").alias("outsider")
    join_condition = F.expr(
        "outsider.shingle = other.shingle AND outsider.label != other.label"
        " AND outsider.size <= other.reach AND other.size <= outsider.reach"
    )
    return probe_postings.join(postings.alias("other"), join_condition).selectExpr(
        "outsider.doc_id", "other.doc_id AS other_id"
    )


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_bytes(batches, _CHUNK_BYTES):
        hashes, sizes = hash_shingles(chunk["bytes"], similarity.shingle_words)
        shingle_sets = (
            hashes[start:stop]
            for start, stop in itertools.pairwise(lengths_to_offsets(sizes))
        )
        columns = {
            "n_shingles": sizes,
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            "registers": to_binary_array(
                set_sketch.compute_sketches(hashes, sizes).ravel(),
                np.arange(len(chunk) + 1) * N_REGISTERS,
            ),
        }
        yield pa.record_batch({name: chunk[name] for name in ROW_KEY} | columns)


def _filter_pairs_by_sketch(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sides = ["low", "high"]
    for pairs in rebatch_by_bytes(batches, _CHUNK_BYTES, "low_registers"):
        registers = [
            flatten_binary(pairs[f"{side}_registers"])[0].view(REGISTER_TYPE)
            for side in sides
        ]
        sizes = [pairs[f"{side}_n_shingles"].to_numpy() for side in sides]
        estimate = set_sketch.JointEstimate(
            *[values.reshape(-1, N_REGISTERS) for values in registers], *sizes
        )
        yield pairs.select(sides).filter(estimate.could_reach(similarity.percent / 100))


def _verify_pairs(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Pairs with the same bucket leader are usually adjacent, so a small cache is enough.
    get_shingles = functools.lru_cache(4)(
        functools.partial(shingle_set, width=similarity.shingle_words)
    )

    def is_near_duplicate(low_text: pa.Scalar, high_text: pa.Scalar) -> bool:
        low_shingles = get_shingles(low_text.as_py())
        high_shingles = get_shingles(high_text.as_py())
        overlap = len(low_shingles & high_shingles)
        return overlap > 0 and 100 * overlap >= similarity.percent * (
            len(low_shingles) + len(high_shingles) - overlap
        )

    for pairs in batches:
        match_mask = pa.array(
            map(is_near_duplicate, pairs["low_bytes"], pairs["high_bytes"]), pa.bool_()
        )
        yield pairs.select(["low", "high"]).filter(match_mask)
