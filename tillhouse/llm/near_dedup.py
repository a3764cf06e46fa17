"""Cluster near-duplicate documents using similarity sketches, LSH banding and exact verification.

1. Compute a fast similarity sketch per document, and collapse documents with equal shingle sets.
2. Assign sketches that match on an entire band to the same bucket.
3. Compare each bucket member with a single pivot, using the full shingle sets. This is linear in
   the bucket size, and resolves the bucket if it shows that all non-pivot members are connected.
4. Run an exact similarity join over the members of unresolved buckets, keyed on their rarest
   shingles (prefix and positional filtering; Xiao et al., 2008). The join runs in rounds and skips
   pairs already known to be connected, so no bucket is capped or expanded into all its pairs.
5. Compute the groups as the connected components of the verified links.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import Batches, to_list_array, slice_batches
from tillhouse.llm.corpus import select_texts_with_unique_ids, deduplicate_by_id, staged
from tillhouse.llm.sketches import ShingleSets, band_keys
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup

# Documents probed per shingle in the first round, and the growth factor for each later round.
FIRST_TURNS, TURN_GROWTH = 32, 16


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents are linked if their shingle sets have a Jaccard similarity of `percent` or more.

    With the default bands, the LSH false negative rate is about one in ten million at 80 percent
    similarity and one in ten billion at 85 percent. A lower threshold needs a smaller `band_size`.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 5

    def reached(self, overlap: Column, left_size: Column, right_size: Column) -> Column:
        """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap.cast("long") >= self.percent * (
            left_size + right_size - overlap
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, its group's `component_id` and a `kept` flag.

    A group is a connected component of linked documents. Its smallest id is the `component_id` and
    identifies the document to keep. Shingles are word n-grams, split on ASCII whitespace and
    ASCII-lowercased, and are compared by 64-bit hash. A text shorter than the shingle width forms
    a single shingle.

    A null or empty text has no shingles and matches nothing. Rows with a null id are dropped, and
    duplicate ids resolve to the row with the greatest text. Other columns are ignored. Texts are
    never truncated.
    """
    docs = select_texts_with_unique_ids(docs)
    sketches = staged(_compute_sketches(docs, similarity))
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    canonical_ids = staged(by_digest.agg(F.min("doc_id").alias("original")))
    deduped = sketches.join(
        canonical_ids.selectExpr("original AS doc_id"), "doc_id", "left_semi"
    )

    memberships = staged(_assign_bucket_pivots(deduped.select("doc_id", "buckets")))
    sets = staged(
        _compute_shingle_sets(
            docs.join(memberships.select("doc_id").distinct(), "doc_id"), similarity
        )
    )
    pivot_pairs = memberships.filter("doc_id != pivot.doc_id").selectExpr(
        "doc_id AS source", "pivot.doc_id AS target", "pivot.pull"
    )
    links = staged(_confirmed(pivot_pairs.distinct(), sets, similarity))
    clusters = staged(_assign_clusters(sets, links))

    unresolved = staged(
        sets.join(staged(_find_unresolved_docs(memberships, clusters)), "doc_id")
    )
    groups = _resolve_clusters(unresolved, clusters, links.drop("pull"), similarity)
    groups = groups.toDF("original", "component_id")
    members = lookup(
        sketches.drop("buckets"), canonical_ids, "digest", spread_by="doc_id"
    )
    component = F.coalesce("component_id", "original", "doc_id")
    return members.join(groups, "original", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one document per near-duplicate group, preserving all columns regardless of name."""
    docs = deduplicate_by_id(docs)
    duplicates = staged(
        near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_sketches(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    width = similarity.shingle_words
    bands = similarity.bands
    band_size = similarity.band_size

    def sketch_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets = ShingleSets.of(batch["text"], width)
            keys = band_keys(sets.sketches(bands * band_size), bands)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    "digest": sets.digests(),
                    "buckets": to_list_array(keys.ravel(), np.full(len(batch), bands)),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return docs.mapInArrow(sketch_partition, schema)


def _compute_shingle_sets(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    width = similarity.shingle_words

    def shingle_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets = ShingleSets.of(batch["text"], width)
            shingles = to_list_array(sets.hashes.view(np.int64), sets.sizes)
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return docs.mapInArrow(shingle_partition, "doc_id long, shingles array<long>")


def _assign_bucket_pivots(sketches: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id` and `pivot` for each member of a bucket with multiple documents.

    The pivot is the member with the highest `pull`, the total size of its shared buckets. Among
    edited copies, this picks the one closest to the original, which the others are most similar to.
    """
    exploded = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = staged(exploded.groupBy("bucket").count().filter("count > 1"))
    by_document = exploded.join(shared_buckets, "bucket").groupBy("doc_id")
    doc_stats = by_document.agg(
        F.sum("count").alias("pull"), F.collect_list("bucket").alias("buckets")
    )
    memberships = staged(doc_stats).select(
        "doc_id", "pull", F.explode("buckets").alias("bucket")
    )
    pivots = staged(
        memberships.groupBy("bucket").agg(
            F.max(F.struct("pull", "doc_id")).alias("pivot")
        )
    )
    return memberships.drop("pull").join(pivots, "bucket")


def _confirmed(
    pairs: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep the (`source`, `target`) pairs whose exact Jaccard similarity meets the threshold."""
    joined = pairs.join(sets.toDF("target", "theirs"), "target")
    joined = joined.join(sets.toDF("source", "ours"), "source")
    overlap = F.size(F.array_intersect("ours", "theirs"))
    is_match = similarity.reached(
        overlap, F.size("ours").cast("long"), F.size("theirs")
    )
    return joined.filter(is_match).select(pairs.columns)


def _assign_clusters(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Set each document's `cluster` to its linked pivot with the highest `pull`, or to its own id.

    Documents in the same cluster are known to be connected and need not be compared.
    """
    best_pivot = F.max(F.struct("pull", "target"))["target"].alias("target")
    assignments = links.groupBy(F.col("source").alias("doc_id")).agg(best_pivot)
    joined = sets.select("doc_id").join(assignments, "doc_id", "left")
    return joined.select("doc_id", F.coalesce("target", "doc_id").alias("cluster"))


def _find_unresolved_docs(memberships: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the documents in buckets that span multiple clusters, ignoring each bucket's pivot."""
    members = memberships.filter("doc_id != pivot.doc_id").join(clusters, "doc_id")
    unresolved = members.groupBy("bucket").agg(
        (F.min("cluster") != F.max("cluster")).alias("mixed")
    )
    unresolved = staged(unresolved.filter("mixed").select("bucket"))
    return members.join(unresolved, "bucket").select("doc_id").distinct()


def _resolve_clusters(
    sets: DataFrame,
    clusters: DataFrame,
    links: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Iteratively merge clusters using `links` and all links among the documents in `sets`."""
    pending = staged(_build_prefix_index(sets, similarity))
    probe_limit = FIRST_TURNS
    while True:
        candidates = staged(
            _filter_candidate_prefixes(pending.join(clusters, "doc_id"), similarity)
        )
        new_links = _confirmed(
            _generate_candidate_pairs(candidates, probe_limit, similarity),
            sets,
            similarity,
        )
        links = staged(links.union(new_links))
        clusters = staged(_merge_clusters(clusters, links))
        pending = candidates.filter(F.col("turn") >= probe_limit).select(
            pending.columns
        )
        if pending.isEmpty():
            return clusters
        probe_limit *= TURN_GROWTH


def _build_prefix_index(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Index each document by its rarest shingles. Any matching pair shares at least one of them.

    With each set sorted by ascending document frequency, the overlap of two sets is bounded by
    `rest`, the number of shingles either has from their first shared shingle onwards. Widely quoted
    passages sort last, so they generate no candidate pairs. `turn` is a document's approximate
    rank, in hash order, among the documents containing the shingle.
    """
    size = F.size("shingles").cast("long").alias("size")
    remaining = F.col("rest")
    postings = sets.select("doc_id", size, "shingles").withColumn(
        "shingle", F.explode("shingles")
    )
    doc_freqs = staged(postings.groupBy("shingle").count().filter("count > 1"))
    freq_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    ranked = postings.join(doc_freqs, "shingle").withColumn(
        "rest", F.row_number().over(freq_window)
    )
    probe_rank = F.shiftrightunsigned(F.xxhash64("doc_id"), 32) / 2**32 * F.col("count")
    prefixes = ranked.filter(similarity.reached(remaining, F.col("size"), remaining))
    return prefixes.select(
        "doc_id", "size", "shingle", "rest", probe_rank.alias("turn")
    )


def _filter_candidate_prefixes(
    prefixes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep prefixes that could still link two clusters. `is_main` flags a shingle's largest cluster."""
    cluster_stats = prefixes.groupBy("shingle", "cluster").agg(
        F.count("*").alias("members"), F.min("size").alias("smallest")
    )
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        F.count("*").alias("clusters"),
        F.min("smallest").alias("smallest"),
        F.max(F.struct("members", "cluster"))["cluster"].alias("main_cluster"),
    )
    unresolved = prefixes.join(staged(shingle_stats.filter("clusters > 1")), "shingle")
    candidates = unresolved.filter(
        similarity.reached(F.col("rest"), F.col("size"), F.col("smallest"))
    )
    return candidates.selectExpr(*prefixes.columns, "cluster = main_cluster AS is_main")


def _generate_candidate_pairs(
    prefixes: DataFrame, probe_limit: int, similarity: SimilaritySettings
) -> DataFrame:
    """Generate cross-cluster pairs that pass the prefix and positional filters.

    Only rows with `turn` below `probe_limit` are probed. A shingle's largest cluster is joined only
    to other clusters, which avoids a self-join on a large group of duplicates.
    """
    is_main_key = F.explode(F.array_distinct(F.array(F.lit(False), ~F.col("is_main"))))
    probes = prefixes.filter(F.col("turn") < probe_limit).withColumn(
        "is_main", is_main_key
    )
    pairs = probes.alias("one").join(prefixes.alias("other"), ["shingle", "is_main"])
    max_overlap = F.least("one.rest", "other.rest")
    pairs = pairs.filter(
        similarity.reached(max_overlap, F.col("one.size"), F.col("other.size"))
    )
    id_cols = "one.doc_id", "other.doc_id"
    endpoints = F.greatest(*id_cols).alias("source"), F.least(*id_cols).alias("target")
    return pairs.filter("one.cluster != other.cluster").select(*endpoints).distinct()


def _merge_clusters(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """Map each `doc_id` to the smallest id in its connected component.

    Only links between different clusters take part in the connected components iterations.
    """
    for endpoint in ("source", "target"):
        joined = links.join(clusters.toDF(endpoint, "cluster"), endpoint)
        links = joined.withColumn(endpoint, F.col("cluster")).drop("cluster")
    components = staged(connected_components(links).toDF("cluster", "component"))
    members = clusters.join(components, "cluster", "left")
    members = members.select(
        "doc_id", F.coalesce("component", "cluster").alias("component")
    )
    min_ids = staged(members.groupBy("component").agg(F.min("doc_id").alias("cluster")))
    return members.join(min_ids, "component").select("doc_id", "cluster")
