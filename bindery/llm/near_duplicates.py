"""Near-duplicate detection with weighted MinHash LSH, verified by weighted Jaccard similarity.

Exact duplicates are collapsed up front. Texts that share an LSH band are first compared with its
most representative text (the leader), which resolves a near-duplicate cluster of any size in linear
time. Unresolved texts are then compared with the rest of their band, so no edge is lost to a size
cap. Both passes run in bounded-size tiles and emit only edges that merge two classes, not all pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from bindery.llm.arrays import unpack
from bindery.llm.corpus import sanitized_text
from bindery.llm.shingle_vectors import SimilarityConfig, build_candidate_vectors
from bindery.operators.graph import connected_components
from bindery.operators.joins import inner_lookup, left_lookup
from bindery.scratch import materialize, staged

TILE_SHINGLES = 250_000

# Comparisons within a tile can be quadratic, so the number of texts per tile is bounded too.
_TILE_TEXTS = 128

_DIGEST_BYTES = 16


def find_near_duplicate_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``class_id`` and ``class_size``.

    A class is a connected component of exact and near duplicates. Its id is the minimum ``doc_id``,
    which is null only if all its ids are null. Texts without words match only exact duplicates, and
    null text is treated as empty. ``tile_shingles`` bounds the shingles a task compares at a time.
    """
    members = _materialize_members(documents)
    classes = _cluster_texts(documents, members, similarity, tile_shingles)
    return left_lookup(members, classes, "digest").select(
        "doc_id", col("head.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, per ``find_near_duplicate_classes`` class.

    Ties are broken by text digest and then by the remaining columns.
    """
    classes = _cluster_texts(
        documents, _materialize_members(documents), similarity, tile_shingles
    )
    canonical_keys = classes.filter(col("digest") == col("head.digest")).select("head")
    rows = documents.select(
        struct("doc_id", _text_digest()).alias("head"), struct("*").alias("row")
    )
    first_row = min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    return (
        rows.groupBy("head")
        .agg(first_row)
        .join(canonical_keys, "head", "left_semi")
        .select("row.*")
    )


def _text_digest() -> Column:
    return substring(unhex(sha2(sanitized_text(), 256)), 1, _DIGEST_BYTES).alias(
        "digest"
    )


def _materialize_members(documents: DataFrame) -> DataFrame:
    n_bytes = zeroifnull(octet_length("text")).alias("n_bytes")
    return materialize(documents.select("doc_id", _text_digest(), n_bytes), "members")


def _cluster_texts(
    documents: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Map each ``digest`` to its class size and ``head``, the canonical row's id and digest."""
    texts = members.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("n_copies"),
        F.max("n_bytes").alias("n_bytes"),
    )
    n_texts, n_bytes = texts.agg(count("*"), zeroifnull(F.sum("n_bytes"))).first()
    hashed = documents.select(_text_digest(), sanitized_text())
    with staged(
        build_candidate_vectors(hashed, n_texts, n_bytes, similarity), "vectors"
    ) as vectors:
        edges = _find_verified_edges(vectors, similarity, tile_shingles)
    components = connected_components(edges).select(
        substring("node", -_DIGEST_BYTES, _DIGEST_BYTES).alias("digest"), "component"
    )
    clustered = materialize(texts.join(components, "digest", "left"), "texts")
    row_key = struct("doc_id", "digest")
    matched = clustered.filter(isnotnull("component"))
    canonical_keys = matched.groupBy("component").agg(
        min_by(row_key, struct(isnull("doc_id"), row_key)).alias("head"),
        F.sum("n_copies").alias("class_size"),
    )
    classes = inner_lookup(matched, canonical_keys, "component").select(
        "digest", "head", "class_size"
    )
    return classes.union(
        clustered.filter(isnull("component")).select("digest", row_key, "n_copies")
    )


def _find_verified_edges(
    vectors: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return enough edges ``(a, b)`` to connect any two near duplicates that share a band."""

    def find_group_edges(groups: DataFrame) -> DataFrame:
        tiled_vectors = _assign_tiles(groups, tile_shingles).join(
            vectors.drop("bands", "size"), "node"
        )
        edges = tiled_vectors.groupBy("tile").applyInArrow(
            lambda tile: _find_tile_edges(tile, similarity), "a binary, b binary"
        )
        return materialize(edges, "links")

    band_members = vectors.select("node", "size", explode("bands").alias("band"))
    leaders = band_members.groupBy("band").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    candidates = inner_lookup(band_members, leaders.filter("n > 1"), "band")
    followers = materialize(candidates.filter("node != leader"), "followers")
    leader_edges = find_group_edges(_group_by_leader(followers))
    return leader_edges.union(
        find_group_edges(
            _find_unresolved_bands(followers.filter("n > 2"), leader_edges)
        )
    )


def _group_by_leader(followers: DataFrame) -> DataFrame:
    """Group each leader with its followers from all bands, marking the leader as the probe."""
    follower_rows = followers.select(col("leader").alias("group"), "node", "size")
    leader_rows = followers.select("leader", "leader", lit(0))
    role_columns = {"anchor": col("node"), "is_probe": col("node") == col("group")}
    return follower_rows.union(leader_rows).distinct().withColumns(role_columns)


def _find_unresolved_bands(followers: DataFrame, leader_edges: DataFrame) -> DataFrame:
    """Find bands whose followers are not all linked to the same leader (their ``anchor``).

    Bands are grouped by their most frequent anchor. Only texts with a different anchor are probes.
    """
    anchors = leader_edges.groupBy(col("a").alias("node")).agg(
        F.min("b").alias("anchor")
    )
    with_anchors = followers.join(anchors, "node", "left").select(
        "band", "node", "size", coalesce("anchor", "node").alias("anchor")
    )
    unresolved = (
        with_anchors.groupBy("band", "anchor")
        .count()
        .groupBy("band")
        .agg(
            F.max(struct("count", "anchor"))["anchor"].alias("group"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    groups = inner_lookup(with_anchors, unresolved, "band").select(
        "group", "node", "size", "anchor"
    )
    return groups.distinct().withColumn("is_probe", col("anchor") != col("group"))


def _assign_tiles(groups: DataFrame, tile_shingles: int) -> DataFrame:
    """Partition each group into a grid so that every probe shares a ``tile`` with every member.

    Each member is replicated down one grid column. Probes are also replicated across one row.
    """
    size = greatest("size", lit(tile_shingles // _TILE_TEXTS))
    is_probe = col("is_probe")
    grids = groups.groupBy("group").agg(
        floor(F.sum(size) / tile_shingles).alias("last_column"),
        floor(F.sum(when(is_probe, size)) / tile_shingles).alias("last_row"),
    )
    column = pmod(xxhash64("node"), col("last_column") + 1)
    row = pmod(xxhash64("node"), col("last_row") + 1)
    column_cells = transform(sequence(lit(0), "last_row"), lambda i: array(i, column))
    row_cells = transform(sequence(lit(0), "last_column"), lambda j: array(row, j))
    cells = when(is_probe, array_union(column_cells, row_cells)).otherwise(column_cells)
    return (
        inner_lookup(groups, grids, "group")
        .withColumn("cell", explode(cells))
        .select(
            xxhash64("group", "cell").alias("tile"),
            "node",
            "anchor",
            (is_probe & (col("cell")[0] == row)).alias("is_probe"),
        )
    )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare each probe ``b`` with the tile's texts and emit one edge ``(a, b)`` per matching class."""
    shingles, offsets = unpack(tile["shingles"], np.uint32)
    weights = unpack(tile["weights"], np.float32)[0]
    totals = tile["total"].to_numpy()
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    _, classes = np.unique(tile["anchor"].to_numpy(), return_inverse=True)
    edges = []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        unmerged = classes != classes[probe]
        if not unmerged.any():
            break
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights = np.zeros(len(unique_shingles), np.float32)
        probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(weights, probe_weights[shingle_ids])
        overlap = np.add.reduceat(min_weights, offsets[:-1], dtype=float)
        matches = np.flatnonzero(
            unmerged & similarity.reaches(overlap, totals + totals[probe] - overlap)
        )
        matched_classes, first_indices = np.unique(classes[matches], return_index=True)
        edges += [(member, probe) for member in matches[first_indices]]
        classes[np.isin(classes, matched_classes)] = classes[probe]
    members, probes = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": tile["node"].take(members), "b": tile["node"].take(probes)})
