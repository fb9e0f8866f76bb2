"""Detect near-duplicates with MinHash LSH, odd sketches and exact Jaccard verification.

1. Identical texts are collapsed into one *node*, which gets LSH band keys and an odd sketch.
2. Nodes that share a band key are candidates. Buckets with the same minimum node, their *leader*,
   are merged into one *candidate group*, so near-duplicates are compared only a few times rather
   than once per band.
3. Each candidate group is split into tiles of bounded size, and a *cell* of one or two tiles is the
   unit of work. Sketches filter out most candidates first. Only nodes that remain in a pair are
   joined to their texts and compared on full shingle sets. Each cell skips pairs already known to
   be connected and returns a spanning forest, so candidate pairs are never materialized as rows.
4. Each tile is first processed on its own, together with the leader. This connects a group of true
   near-duplicates in linear time. Only nodes outside the group's largest component are then
   compared with the other tiles.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from domicile.llm.arrays import get_string_buffers, lists
from domicile.llm.frames import temp_column_names, text_or_empty, with_arrow_columns
from domicile.llm.shingles import (
    ShingleSets,
    JaccardThreshold,
    odd_sketches,
    pairwise_hamming_distances,
)
from domicile.operators.graph import components
from domicile.operators.joins import lookup_join
from domicile.operators.lineage import CheckpointFn, intermediates, materialize
from domicile.operators.skew import find_hot_keys

# Target number of shingles per tile. Each text counts as at least MIN_NODE_WEIGHT shingles, which
# bounds the number of short texts in a tile.
TILE_SHINGLES = 1 << 18
MIN_NODE_WEIGHT = 512

_CELL_KEYS = ["leader", "low", "high"]
_MEMBER_COLUMNS = ["node", "label", "tile", "bands", "n_shingles", "sketch"]


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Group documents into connected components of pairs with at least this Jaccard `similarity`.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each shingle is a sequence of
    `shingle_words` words, or the whole document if it is shorter. Adds these columns:

    - `n_shingles`: the number of distinct shingles;
    - `component_id`: the minimum `doc_id` in the document's group, null only if all IDs are null;
    - `kept`: whether `doc_id` equals `component_id`. Duplicate rows all get the same value.

    A document with null text or no words forms its own group. Every edge is verified on the full
    shingle sets, and the false negative rate at the threshold is below one in a million.
    """
    (digest_col,) = temp_column_names(docs, "digest")
    keyed_df = docs.withColumn(digest_col, _digest()).drop("n_shingles", "component_id")
    groups_df = _find_duplicate_groups(docs, shingle_words, similarity)
    lookup_df = groups_df.select(
        col("digest").alias(digest_col), "n_shingles", "component_id"
    )
    is_empty = col("n_shingles") == 0
    return (
        lookup_join(keyed_df, lookup_df, [digest_col])
        .withColumn(
            "component_id", when(is_empty, col("doc_id")).otherwise(col("component_id"))
        )
        .withColumn("kept", equal_null("doc_id", "component_id"))
        .drop(digest_col)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep exactly one row with the minimum ID per `near_duplicates` group, columns unchanged.

    Rows with no words are deduplicated only when both their ID and text match.
    """
    digest_col, id_key_col = temp_column_names(docs, "digest", "owner")
    groups_df = _find_duplicate_groups(docs, shingle_words, similarity)

    def build_id_key(has_words: Column, id_col: str) -> Column:
        return concat_ws("", when(has_words, col(id_col)))

    representatives_df = groups_df.filter("chosen").select(
        "digest", build_id_key(col("n_shingles") > 0, "component_id")
    )
    has_words = text_or_empty().rlike(r"[^\x20\x09-\x0D]")
    keyed_df = docs.withColumns(
        {digest_col: _digest(), id_key_col: build_id_key(has_words, "doc_id")}
    )
    matched_df = keyed_df.join(
        representatives_df.toDF(digest_col, id_key_col),
        [digest_col, id_key_col],
        "semi",
    )
    return matched_df.dropDuplicates([digest_col, id_key_col, "doc_id"]).drop(
        digest_col, id_key_col
    )


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    """Return (`digest`, `n_shingles`, `component_id`, `chosen`) for each distinct text.

    `chosen` marks one representative text per group, taken from a row with the group's minimum ID.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    threshold = JaccardThreshold(Fraction(similarity).limit_denominator(1_000_000))
    hashed_df = docs.select(
        "doc_id", _digest().alias("digest"), text_or_empty().alias("text")
    )

    with intermediates(docs.sparkSession, "near-dedup") as checkpoint:
        profiles_df = checkpoint(
            _build_text_profiles(hashed_df, shingle_words, threshold)
        )
        min_aggs = [
            F.min(name).alias(name) for name in ("node", "doc_id", "n_shingles")
        ]
        nodes_df = checkpoint(profiles_df.groupBy("digest").agg(*min_aggs))
        candidates_df = checkpoint(
            _build_candidate_groups(profiles_df, nodes_df, checkpoint)
        )

        def fetch_texts(node_ids_df: DataFrame) -> DataFrame:
            digests_df = checkpoint(
                nodes_df.join(node_ids_df, "node", "semi").select("digest", "node")
            )
            matched_df = lookup_join(
                hashed_df.drop("doc_id"),
                _hint_shuffle_hash(digests_df),
                ["digest"],
                "inner",
            )
            return checkpoint(
                matched_df.groupBy("node").agg(first("text").alias("text"))
            )

        labels_df = _find_components(
            candidates_df, fetch_texts, shingle_words, threshold, checkpoint
        )
        labelled_df = _with_component_labels(nodes_df, labels_df)
        representative = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias(
            "first"
        )
        representatives_df = (
            nodes_df.join(labels_df, "node")
            .groupBy(col("component").alias("label"))
            .agg(representative)
        )
        groups_df = lookup_join(labelled_df, representatives_df, ["label"]).select(
            "digest",
            "n_shingles",
            coalesce("first.doc_id", "doc_id").alias("component_id"),
            (coalesce("first.digest", "digest") == col("digest")).alias("chosen"),
        )
        return materialize(groups_df, "near-duplicates")


def _build_text_profiles(
    df: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    def compute_profiles(texts: pa.Array) -> tuple:
        shingle_sets = ShingleSets.of(texts, shingle_words)
        samples = shingle_sets.samples()
        keys = threshold.band_keys(samples)
        key_lists = lists(np.arange(len(keys) + 1) * keys.shape[1], keys.ravel())
        return shingle_sets.sizes, key_lists, odd_sketches(samples)

    schema = "n_shingles long, keys array<long>, sketch binary"
    profiles_df = with_arrow_columns(df, compute_profiles, schema, col("text"))
    return profiles_df.drop("text").withColumn("node", monotonically_increasing_id())


def _build_candidate_groups(
    profiles_df: DataFrame, nodes_df: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Return one row per (`leader`, `node`), with a `bands` bitmask of their shared LSH buckets."""
    nonempty_df = profiles_df.filter("n_shingles > 0").select("node", "keys")
    distinct_df = checkpoint(
        nonempty_df.join(_hint_shuffle_hash(nodes_df), "node", "semi")
    )
    band_keys_df = distinct_df.select("node", posexplode("keys").alias("band", "key"))
    buckets_df = band_keys_df.groupBy("key").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    shared_buckets_df = checkpoint(buckets_df.filter("size > 1").drop("size"))
    members_df = (
        lookup_join(
            band_keys_df, _hint_shuffle_hash(shared_buckets_df), ["key"], "inner"
        )
        .groupBy("leader", "node")
        .agg(expr("bit_or(shiftleft(1L, band))").alias("bands"))
    )
    return _hint_shuffle_hash(members_df).join(
        profiles_df.select("node", "n_shingles", "sketch"), "node"
    )


def _find_components(
    candidates_df: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    shingle_words: int,
    threshold: JaccardThreshold,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return (`node`, `component`) for nodes with at least one verified edge."""

    def filter_candidates(cells_df: DataFrame) -> DataFrame:
        def filter_paired_nodes(cell: pa.Table) -> pa.Table:
            return cell.filter(_find_candidate_pairs(cell, threshold).any(axis=1))

        cells_df = cells_df.select(*_CELL_KEYS, *_MEMBER_COLUMNS)
        return checkpoint(
            cells_df.groupBy(*_CELL_KEYS).applyInArrow(
                filter_paired_nodes, cells_df.schema
            )
        )

    def verify_candidates(cells_df: DataFrame) -> DataFrame:
        def build_forest(cell: pa.Table) -> pa.Table:
            return _spanning_forest(cell, shingle_words, threshold)

        grouped = cells_df.join(texts_df, "node").groupBy(*_CELL_KEYS)
        return checkpoint(grouped.applyInArrow(build_forest, "a long, b long"))

    tile_counts_df = candidates_df.groupBy("leader").agg(
        _tile_count(lit(True)).alias("tiles")
    )
    candidates_df = lookup_join(candidates_df, tile_counts_df, ["leader"], "inner")
    multi_tile_df = checkpoint(candidates_df.filter("tiles > 1"))
    filtered_df = filter_candidates(_build_single_tile_cells(candidates_df))
    texts_df = fetch_texts(
        filtered_df.select("node").union(multi_tile_df.select("node"))
    )
    edges_df = verify_candidates(filtered_df)
    if not multi_tile_df.isEmpty():
        labelled_df = checkpoint(
            _with_component_labels(multi_tile_df, components(edges_df, checkpoint))
        )
        edges_df = edges_df.union(
            verify_candidates(
                filter_candidates(_build_unmatched_node_cells(labelled_df))
            )
        )
    return components(edges_df, checkpoint)


def _hint_shuffle_hash(build_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting texts or broadcasting a corpus-scale table."""
    return build_df.hint("shuffle_hash")


def _with_component_labels(nodes_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    joined_df = nodes_df.join(labels_df, "node", "left")
    return joined_df.withColumn("label", coalesce("component", "node")).drop(
        "component"
    )


def _tile_count(condition: Column) -> Column:
    weight = when(condition, greatest("n_shingles", lit(MIN_NODE_WEIGHT))).otherwise(0)
    return least(ceil(F.sum(weight) / TILE_SHINGLES), count_if(condition))


def _assign_tile(tile_count_col: str) -> Column:
    return pmod(xxhash64("node", "leader"), col(tile_count_col))


def _build_single_tile_cells(candidates_df: DataFrame) -> DataFrame:
    """Build one cell per tile, replicating the group's leader into each."""
    is_leader = col("node") == col("leader")
    all_tiles = sequence(lit(0), col("tiles") - 1)
    tiles = when(is_leader, all_tiles).otherwise(array(_assign_tile("tiles")))
    cell_columns = {"low": col("tile"), "high": col("tile"), "label": col("node")}
    return candidates_df.withColumn("tile", explode(tiles)).withColumns(cell_columns)


def _build_unmatched_node_cells(candidates_df: DataFrame) -> DataFrame:
    """Pair each tile of nodes outside a group's largest component with every tile in the group."""
    counts_df = candidates_df.groupBy("leader", "label").count()
    main_labels_df = counts_df.groupBy("leader").agg(
        F.max(struct("count", "label"))["label"].alias("main")
    )
    hot_keys = find_hot_keys(candidates_df, ["leader"])
    is_unmatched = col("label") != col("main")
    joined_df = lookup_join(
        candidates_df, main_labels_df, ["leader"], "inner", hot_keys
    )
    tile_counts_df = joined_df.groupBy("leader").agg(
        _tile_count(is_unmatched).alias("stray_tiles"),
        _tile_count(~is_unmatched).alias("main_tiles"),
    )
    n_unmatched_tiles = col("stray_tiles")
    n_main_tiles = col("main_tiles")
    tile = when(is_unmatched, _assign_tile("stray_tiles")).otherwise(
        n_unmatched_tiles + _assign_tile("main_tiles")
    )
    paired_tiles = sequence(
        lit(0),
        when(is_unmatched, n_unmatched_tiles + n_main_tiles).otherwise(
            n_unmatched_tiles
        )
        - 1,
    )
    return (
        lookup_join(
            joined_df,
            tile_counts_df.filter(n_unmatched_tiles > 0),
            ["leader"],
            "inner",
            hot_keys,
        )
        .withColumn("tile", tile)
        .withColumn("other", explode(paired_tiles))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
    )


def _find_candidate_pairs(cell: pa.Table, threshold: JaccardThreshold) -> np.ndarray:
    """Return a mask of the node pairs that share a band and pass the size and sketch filters."""
    bands, labels, tiles, sizes = (
        cell[name].to_numpy() for name in ("bands", "label", "tile", "n_shingles")
    )
    pair_mask = (bands[:, None] & bands != 0) & (labels[:, None] != labels)
    if cell["low"][0] != cell["high"][0]:
        pair_mask &= tiles[:, None] != tiles
    size_mask = threshold.is_met(sizes[:, None], sizes)
    sketches = (
        get_string_buffers(cell["sketch"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(cell), -1)
    )
    sketch_mask = pairwise_hamming_distances(sketches) <= threshold.sketch_limit
    return pair_mask & size_mask & size_mask.T & sketch_mask


def _spanning_forest(
    cell: pa.Table, shingle_words: int, threshold: JaccardThreshold
) -> pa.Table:
    """Return verified edges (`a`, `b`) forming a spanning forest of the cell's similarity graph."""
    candidates = np.triu(_find_candidate_pairs(cell, threshold))
    shingle_sets = ShingleSets.of(cell["text"].combine_chunks(), shingle_words)
    labels = cell["label"].to_numpy().copy()
    edges = []
    for i in np.flatnonzero(candidates.any(axis=1)):
        neighbours = np.flatnonzero(candidates[i] & (labels != labels[i]))
        if not len(neighbours):
            continue
        intersection_sizes = shingle_sets.shared(i, neighbours)
        matches = neighbours[
            threshold.is_met(
                intersection_sizes,
                shingle_sets.sizes[i]
                + shingle_sets.sizes[neighbours]
                - intersection_sizes,
            )
        ]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        edges += [(i, j) for j in matches[first_indices]]
        labels[np.isin(labels, matched_labels)] = labels[i]
    a, b = cell["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.table({"a": a, "b": b})
