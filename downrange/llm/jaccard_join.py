"""An exact self-join of documents on the Jaccard index of their word shingles.

Words are split on ASCII whitespace, with A-Z lower-cased. A text with too few words for a shingle
counts as one shingle; a text without words has an empty set and matches nothing.

The method is the partition filter of Deng, Li, Wen and Feng (*An Efficient Partition Based Method
for Exact Set Similarity Joins*, 2015). Within a band of set sizes, shingles are hashed into
segments. One probe of a segment finds the sets that match it exactly, and a second finds those
that differ by one shingle. A match at distance d is missed by at most d probes, so d + 1 suffice,
and each set selects the probes with the shortest posting lists. The steps are:

1. Deduplicate documents with identical shingle sets.
2. Prune sets with more than d segments that occur in no other set.
3. Use the shingles unique to a set to bound its ``reach``, the size of its largest possible match.
   A set whose reach is below its own size, such as a filled-in template, is never the smaller of a
   pair. It is therefore not indexed, which avoids comparing many such sets with each other.
4. Index each set's segments and one-deletion neighbourhoods, and allocate its probes. A posting
   list with no set within the size bound has zero cost.
5. Verify candidates against their actual words, in tiles of bounded size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downrange.llm.batches import to_bytes_list, unflatten_bytes, map_slices
from downrange.llm.shingle_segments import (
    BandAssignments,
    SimilarityConfig,
    compute_signatures,
    compute_spanning_edges,
)
from downrange.llm.tables import (
    finish_step,
    join_sparse,
    split_conflicting_texts,
    exclude_documents,
)
from downrange.operators.components import connected_components
from downrange.operators.joins import skew_aware_join
from downrange.runtime import spread

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(words=5, percent=80)

# Approximate shingle and document limits for one side of a tile. The initial tiles only need to
# connect most of a cluster, so they can hold fewer documents.
TILE_SHINGLES = 1 << 18
_TILE_DOCUMENTS, _FIRST_TILE_DOCUMENTS = 128, 64

_SLICE_BYTES = 1 << 20


class _Candidates(NamedTuple):
    """Output of the filtering phase, to be verified."""

    # doc_id, n_shingles and set_id: the smallest doc_id with an identical, non-empty set.
    sets: DataFrame
    # doc_id and text of the sets that may have a match.
    suspects: DataFrame
    # home, doc_id, n_shingles, n_lists, probes and indexed. Probed posting lists are grouped into
    # buckets keyed by ``home``, the id of their most representative member. Every similar pair
    # shares a bucket in which one set probes and the other is indexed.
    homes: DataFrame


def cluster_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    The first pass compares each set within one tile of its best bucket, which connects most of a
    large cluster in linear time. The second pass verifies all candidates not yet connected.

    A null, empty or blank text forms a singleton cluster, long texts are not truncated, and the
    threshold is inclusive. Every row with a ``doc_id``, including duplicates, yields one output
    row. If an id has conflicting texts, one determines the result for all. Other columns are ignored.

    Returns:
        For every row: doc_id, n_shingles, component_id (the smallest doc_id in its component) and
        set_id (the smallest doc_id with the same non-empty set, or its own).
    """
    sets, candidate_docs, buckets = _find_candidates(docs, similarity)

    def find_edges(tiles: DataFrame) -> DataFrame:
        return finish_step(
            _verify_candidates(tiles, candidate_docs, similarity, spanning=True)
        )

    initial_edges = find_edges(_assign_initial_tiles(buckets, tile_shingles))
    remaining_blocks = _build_cross_component_blocks(
        _with_component(buckets, initial_edges, "doc_id")
    )
    all_edges = initial_edges.unionByName(
        find_edges(_split_into_tiles(remaining_blocks, tile_shingles))
    )
    return _with_component(sets, all_edges, "set_id").select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), "set_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY,
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct sets; exact duplicates are not expanded into pairs.

    Returns:
        The pairs as a, b (set ids, a < b), n_common and n_union; and the doc_id, n_shingles and
        set_id of every input row.
    """
    sets, candidate_docs, buckets = _find_candidates(docs, similarity)
    blocks = buckets.withColumnsRenamed(
        {"home": "sheet", "probes": "left", "indexed": "right"}
    )
    pairs = _verify_candidates(
        _split_into_tiles(blocks, tile_shingles),
        candidate_docs,
        similarity,
        spanning=False,
    )
    return pairs.distinct(), sets


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each cluster of similar documents."""
    clusters = cluster_similar_documents(docs, similarity)
    return exclude_documents(
        docs, clusters.filter(F.col("doc_id") != F.col("component_id"))
    )


def _find_candidates(docs: DataFrame, similarity: SimilarityConfig) -> _Candidates:
    texts, conflicts = split_conflicting_texts(docs)
    sets = _deduplicate_shingle_sets(spread(texts), similarity)
    is_duplicate = F.col("doc_id") != F.col("set_id")
    deduplicated = exclude_documents(spread(texts), sets.filter(is_duplicate))
    candidate_bands = finish_step(
        _prefilter_sets(deduplicated, sets.filter(~is_duplicate), similarity)
    )
    # Each shingle of a candidate expands to several rows, so these partitions must not be coalesced.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = join_sparse(texts, candidate_bands).repartition(
        n_partitions, "doc_id"
    )
    candidate_docs = finish_step(repartitioned.dropDuplicates(["doc_id"]))
    unique_counts = finish_step(
        _count_unique_shingles(spread(candidate_docs), similarity)
    )
    docs_with_counts = (
        spread(candidate_docs).join(unique_counts, "doc_id", "left").fillna(0, "n_lone")
    )
    buckets = finish_step(
        _allocate_probes(_find_shared_index_entries(docs_with_counts, similarity))
    )
    conflict_sets = conflicts.select("doc_id").join(
        sets.drop("seats").distinct(), "doc_id"
    )
    return _Candidates(sets.drop("seats").union(conflict_sets), candidate_docs, buckets)


def _deduplicate_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def summarize_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            hashes, offsets = similarity.sets(batch["text"])
            serialized_sets = to_bytes_list(
                unflatten_bytes(hashes.view(np.uint8), offsets * hashes.itemsize)
            )
            assignments = similarity.seats(np.diff(offsets))
            band_structs = pa.StructArray.from_arrays(
                [assignments.band, assignments.distance], ["band", "distance"]
            )
            band_offsets = np.searchsorted(assignments.row, range(len(offsets)))
            band_lists = pa.ListArray.from_arrays(band_offsets, band_structs)
            digests = list(map(xxhash.xxh3_128_digest, serialized_sets))
            yield [batch["doc_id"], np.diff(offsets), digests, band_lists]

    schema = (
        "doc_id bigint, n_shingles bigint, digest binary,"
        " seats array<struct<band: int, distance: bigint>>"
    )
    sets = finish_step(
        map_slices(texts, summarize_sets, schema, slice_bytes=_SLICE_BYTES)
    )
    groups = sets.filter(F.col("n_shingles") > 0).groupBy("digest")
    canonical_ids = groups.agg(F.min("doc_id").alias("set_id"), F.count("*").alias("n"))
    joined = skew_aware_join(
        sets, finish_step(canonical_ids.filter(F.col("n") > 1)), "digest", "left"
    )
    set_id = F.coalesce("set_id", "doc_id").alias("set_id")
    return finish_step(joined.select("doc_id", "n_shingles", "seats", set_id))


def _prefilter_sets(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets that may have a match, with a bitmap of their candidate ``bands``.

    ``oddness`` is an outlier score that increases with the fraction of segments unique to the set.
    """

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            hashes, offsets = similarity.sets(batch["text"])
            assignments = similarity.seats(np.diff(offsets))
            signatures = compute_signatures(hashes, offsets, assignments)
            assignment_idx = signatures.seat[~signatures.is_empty]
            doc_ids = batch["doc_id"].to_numpy()[assignments.row]
            yield [
                signatures.whole[~signatures.is_empty],
                assignments.band[assignment_idx],
                doc_ids[assignment_idx],
            ]

    schema = "signature bigint, band int, doc_id bigint"
    unique_segment_counts = (
        map_slices(texts, emit_signatures, schema, slice_bytes=_SLICE_BYTES)
        .groupBy("signature", "band")
        .agg(F.count("*").alias("n_holders"), F.min("doc_id").alias("doc_id"))
        .filter(F.col("n_holders") == 1)
        .groupBy("doc_id", "band")
        .agg(F.count("*").alias("n_lone"))
    )
    n_unique = F.zeroifnull("n_lone")
    return (
        sets.select("doc_id", F.inline("seats"))
        .join(unique_segment_counts, ["doc_id", "band"], "left")
        .filter(n_unique <= F.col("distance"))
        .groupBy("doc_id")
        .agg(
            F.bit_or(F.expr("shiftleft(1L, band)")).alias("bands"),
            F.min(n_unique / (F.col("distance") + 1)).alias("oddness"),
        )
        # Break ties deterministically so that a cluster's posting lists map to the same bucket.
        .withColumn("oddness", F.col("oddness") + F.xxhash64("doc_id") / 2.0**76)
    )


def _count_unique_shingles(
    candidate_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each set's shingles that occur in no other candidate, omitting sets with none."""

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            hashes, offsets = similarity.sets(batch["text"])
            yield [
                hashes.view(np.int64),
                batch["doc_id"].to_numpy().repeat(np.diff(offsets)),
            ]

    schema = "shingle bigint, doc_id bigint"
    return (
        map_slices(
            candidate_docs.select("doc_id", "text"),
            emit_shingles,
            schema,
            slice_bytes=_SLICE_BYTES,
        )
        .groupBy("shingle")
        .agg(F.count("*").alias("n_holders"), F.min("doc_id").alias("doc_id"))
        .filter(F.col("n_holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_lone"))
    )


def _find_shared_index_entries(
    candidate_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index segments and their one-deletion neighbours, keeping entries that match another entry.

    Each entry includes the lengths of its signature's two posting lists and their bucket key,
    ``home``. An entry is dropped if every set in those lists exceeds its size bound, ``reach``.
    """

    def emit_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            hashes, offsets = similarity.sets(batch["text"])
            assignments = similarity.seats(np.diff(offsets))
            is_candidate_band = (
                batch["bands"].to_numpy()[assignments.row] >> assignments.band & 1 == 1
            )
            assignments = BandAssignments(
                *(values[is_candidate_band] for values in assignments)
            )
            signatures = compute_signatures(hashes, offsets, assignments)
            segment_idx = np.concatenate(
                [np.arange(len(signatures.whole)), signatures.source]
            )
            assignment_idx = signatures.seat[segment_idx]
            row_idx = assignments.row[assignment_idx]
            sizes = np.diff(offsets)
            max_match_sizes = similarity.reach(sizes, batch["n_lone"].to_numpy())
            yield [
                np.concatenate([signatures.whole, signatures.less_one]),
                np.arange(len(segment_idx)) < len(signatures.whole),
                segment_idx
                - np.searchsorted(signatures.seat, range(len(assignments.row)))[
                    assignment_idx
                ],
                batch["doc_id"].to_numpy()[row_idx],
                assignments.band[assignment_idx],
                assignments.is_own[assignment_idx]
                & (max_match_sizes >= sizes)[row_idx],
                (2 * assignments.n_segments - assignments.distance_down - 1)[
                    assignment_idx
                ],
                sizes[row_idx],
                max_match_sizes[row_idx],
                batch["oddness"].to_numpy()[row_idx],
            ]

    schema = (
        "signature bigint, whole boolean, segment int, doc_id bigint, band int, indexed boolean,"
        " spare_probes int, n_shingles int, reach int, oddness double"
    )
    entries = map_slices(
        candidate_docs, emit_index_entries, schema, slice_bytes=_SLICE_BYTES // 4
    )
    is_full_segment = F.col("whole")
    is_indexed = F.col("indexed")
    posting_stats = entries.groupBy("signature").agg(
        F.count_if(is_indexed & is_full_segment).alias("n_whole"),
        F.count_if(is_indexed & ~is_full_segment).alias("n_less_one"),
        F.min(F.when(is_indexed, F.col("n_shingles"))).alias("smallest"),
        F.min_by("doc_id", "oddness").alias("home"),
        ((F.count("*") > 1) & F.bool_or(is_full_segment)).alias("meets"),
    )
    shared_signatures = posting_stats.filter(
        F.col("meets") & (F.col("n_whole") + F.col("n_less_one") > 0)
    ).drop("meets")
    # Both sides are shuffled only for this join, so AQE can split a skewed signature's partition.
    joined = entries.drop("oddness").join(finish_step(shared_signatures), "signature")
    return finish_step(
        joined.filter(F.col("smallest") <= F.col("reach")).drop("smallest", "reach")
    )


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Drop each set's most expensive probes, then group probing and matched sets into buckets."""

    def make_lookup(probe: int, matches_full_segment: bool, cost: Column) -> Column:
        fields = {
            "probe": F.lit(probe),
            "finds_whole": F.lit(matches_full_segment),
            "cost": cost,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    n_other_sets = F.col("n_whole") - F.col("indexed").cast("int")
    full_segment_lookups = F.array(
        make_lookup(1, True, n_other_sets), make_lookup(2, False, F.col("n_less_one"))
    )
    lookups = F.when(F.col("whole"), full_segment_lookups).otherwise(
        F.array(make_lookup(2, True, F.col("n_whole")))
    )
    # The second probe requires the first, so its cost includes the first probe's posting lists.
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("doc_id", "band", "segment").orderBy("probe")
    )
    cost_desc_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("price"), F.desc("probe"), "segment"
    )
    probes = finish_step(
        entries.repartition("doc_id")
        .select("*", F.inline(lookups))
        .withColumn("price", cumulative_cost)
        .filter(F.col("price") > 0)
        .withColumn("dearness", F.dense_rank().over(cost_desc_window))
        .filter((F.col("dearness") > F.col("spare_probes")) & (F.col("cost") > 0))
        .select(
            "signature",
            F.col("finds_whole").alias("whole"),
            "home",
            "doc_id",
            "n_shingles",
        )
    )
    probed_keys = finish_step(probes.select("signature", "whole").distinct())
    matched_entries = entries.filter("indexed").join(
        probed_keys, ["signature", "whole"], "left_semi"
    )
    member_cols = ["home", "doc_id", "n_shingles"]
    return (
        probes.select(*member_cols, F.lit(False).alias("indexed"))
        .unionByName(matched_entries.select(*member_cols, "indexed"))
        .groupBy(*member_cols)
        .agg(
            F.count("*").alias("n_lists"),
            F.bool_or(~F.col("indexed")).alias("probes"),
            F.bool_or("indexed").alias("indexed"),
        )
    )


def _assign_initial_tiles(buckets: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each set to one tile of the bucket it shares the most posting lists with.

    Every tile also includes the bucket's representative document.
    """
    best_buckets = buckets.groupBy("doc_id", "n_shingles").agg(
        F.max(F.struct("n_lists", "home"))["home"].alias("sheet")
    )
    best_buckets = finish_step(best_buckets)
    n_tiles = F.ceil(
        _sum_tile_weight(F.lit(True), tile_shingles, _FIRST_TILE_DOCUMENTS)
        / tile_shingles
    )
    tile_counts = best_buckets.groupBy("sheet").agg(n_tiles.alias("n_blocks"))
    tile_idx = F.pmod(F.xxhash64("doc_id"), "n_blocks")
    both_sides = [F.lit(True).alias("left"), F.lit(True).alias("right")]
    return (
        skew_aware_join(best_buckets, finish_step(tile_counts), "sheet")
        .select(
            F.struct("sheet", tile_idx).alias("tile"),
            F.explode(F.array("doc_id", "sheet")),
        )
        .select("tile", F.col("col").alias("doc_id"), *both_sides)
        .distinct()
    )


def _build_cross_component_blocks(buckets: DataFrame) -> DataFrame:
    """Build blocks of left and right sets that cover all candidate pairs across components.

    Buckets with the same largest component share two blocks, keyed by ``sheet``. One pairs probing
    sets outside that component with all indexed sets; the other pairs probing sets inside it with
    indexed sets outside it.
    """
    buckets = finish_step(buckets)
    multi_component_buckets = (
        buckets.groupBy("home", "component")
        .count()
        .groupBy("home")
        .agg(
            F.max(F.struct("count", "component")).alias("main"),
            F.count("*").alias("n_parts"),
        )
        .filter(F.col("n_parts") > 1)
        .select("home", F.col("main.component").alias("main"))
    )
    in_main_component = F.col("component") == F.col("main")
    probes_from_main = F.col("from_inside")
    return finish_step(
        skew_aware_join(buckets, finish_step(multi_component_buckets), "home")
        .withColumn("from_inside", F.explode(F.array(F.lit(False), F.lit(True))))
        .groupBy(F.struct("main", "from_inside").alias("sheet"), "doc_id", "n_shingles")
        .agg(
            F.bool_or(F.col("probes") & (in_main_component == probes_from_main)).alias(
                "left"
            ),
            F.bool_or(F.col("indexed") & ~(in_main_component & probes_from_main)).alias(
                "right"
            ),
        )
        .filter(F.col("left") | F.col("right"))
    )


def _split_into_tiles(blocks: DataFrame, tile_shingles: int) -> DataFrame:
    """Split each block (``sheet``) of ``left`` by ``right`` sets into tiles and list their members.

    A narrow block gets smaller, square tiles, which adds parallelism with little extra replication.
    """
    left_weight, right_weight = (
        _sum_tile_weight(F.col(side), tile_shingles) for side in ("left", "right")
    )
    tile_size = F.greatest(
        F.least(left_weight, right_weight, F.lit(tile_shingles)),
        F.lit(tile_shingles / 8),
    )

    def count_splits(side: str, weight: Column) -> Column:
        return F.nullifzero(F.least(F.ceil(weight / tile_size), F.count_if(side)))

    grid_shapes = blocks.groupBy("sheet").agg(
        count_splits("left", left_weight).alias("n_rows"),
        count_splits("right", right_weight).alias("n_columns"),
    )
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    row, column = (F.pmod(F.xxhash64("doc_id"), n) for n in (n_rows, n_columns))
    row_cells = F.when(
        F.col("left"), F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    )
    column_cells = F.when(
        F.col("right"), F.sequence(column, n_rows * n_columns - 1, n_columns)
    )
    cells = F.array_distinct(
        F.flatten(F.array_compact(F.array(row_cells, column_cells)))
    )
    return (
        skew_aware_join(blocks, finish_step(grid_shapes.dropna()), "sheet")
        .withColumn("cell", F.explode(cells))
        .select(
            F.struct("sheet", "cell").alias("tile"),
            "doc_id",
            (F.col("left") & (F.floor(F.col("cell") / n_columns) == row)).alias("left"),
            (F.col("right") & (F.col("cell") % n_columns == column)).alias("right"),
        )
    )


def _sum_tile_weight(
    condition: Column, tile_shingles: int, max_docs: int = _TILE_DOCUMENTS
) -> Column:
    """Sum shingle counts where ``condition`` holds, clamped so a tile fits 1 to ``max_docs`` sets."""
    weight = F.greatest("n_shingles", F.lit(tile_shingles // max_docs))
    return F.sum(F.when(condition, F.least(weight, F.lit(tile_shingles))))


def _verify_candidates(
    tiles: DataFrame,
    candidate_docs: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool,
) -> DataFrame:
    """Return each tile's similar pairs or, if ``spanning``, just enough edges to connect them."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        side_masks = tile["left"].to_numpy(), tile["right"].to_numpy()
        a, b, n_common, n_union = similarity.overlaps(
            tile["text"].combine_chunks(), *side_masks
        )
        overlap_cols = {} if spanning else {"n_common": n_common, "n_union": n_union}
        pair_indices = compute_spanning_edges(a, b, len(tile)) if spanning else (a, b)
        a, b = np.sort(tile["doc_id"].to_numpy()[np.stack(pair_indices)], axis=0)
        return pa.table({"a": a, "b": b, **overlap_cols})

    schema = "a bigint, b bigint" + (
        "" if spanning else ", n_common bigint, n_union bigint"
    )
    tiles_with_text = tiles.join(candidate_docs.select("doc_id", "text"), "doc_id")
    return tiles_with_text.groupBy("tile").applyInArrow(verify_tile, schema)


def _with_component(df: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Add a ``component`` column with the smallest id connected to ``key`` through ``edges``."""
    labels = connected_components(edges)
    min_ids = finish_step(
        labels.groupBy("component").agg(F.min("id").alias("smallest"))
    )
    id_mapping = skew_aware_join(labels, min_ids, "component").select(
        F.col("id").alias(key), "smallest"
    )
    labelled = skew_aware_join(df, finish_step(id_mapping), key, "left")
    return labelled.withColumn("component", F.coalesce("smallest", key)).drop(
        "smallest"
    )
