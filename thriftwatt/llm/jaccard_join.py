"""Exact Jaccard similarity self-join on documents' word shingles, using signature trees.

`neighbourhoods` partitions the corpus without separating any similar pair. `page_tree` traverses the top
of each neighbourhood's tree to find candidate page pairs, and `signature_tree` refines those into
candidate document pairs, whose exact overlap is then computed.

`ShingleSets` defines each text's shingle set: a null or wordless text has an empty set and matches nothing.
The similarity threshold is inclusive. Ids are handled as in `corpus.deduplicate_by_id`, other columns
are ignored, and empty input gives empty output.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.llm.components import connected_components
from thriftwatt.llm.corpus import (
    compact_partitions,
    broadcast_or_salted_join,
    select_texts_by_id,
    join_by_doc_id,
)
from thriftwatt.llm.neighbourhoods import ShingleStats
from thriftwatt.llm.page_tree import find_candidate_page_pairs, assign_pages
from thriftwatt.llm.shingles import ShingleSets, Similarity
from thriftwatt.llm.signature_tree import (
    Signatures,
    SignatureTree,
    find_candidate_pairs,
)
from thriftwatt.llm.tasks import Columns, map_groups
from thriftwatt.storage.workspace import materialize_as_parquet, checkpoint_with_metrics

_SIMILAR_PAIRS_SCHEMA = (
    "doc_id bigint, other_id bigint, n_common bigint, n_either bigint"
)


class NearDuplicates(NamedTuple):
    """Near-duplicate clusters and the similarity edges that connect them.

    Attributes:
        classes: one row per document: doc_id, n_shingles and component_id (the minimum doc_id in its cluster).
        links: enough edges (doc_id < other_id, n_common, n_either) to connect each cluster.
    """

    classes: DataFrame
    links: DataFrame


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> NearDuplicates:
    """Cluster documents connected by similarity edges, without enumerating all pairs within a cluster.

    Each page is first compared with itself and the next page, which merges most of any large cluster.
    The tree traversal then skips pairs within a cluster and finds the remaining edges between clusters.
    """
    shingle_counts, candidates = _find_candidates(docs, similarity)
    paged_docs = assign_pages(candidates)
    pages = compact_partitions(paged_docs.select("neighbourhood", "page").distinct())
    pages, metrics = checkpoint_with_metrics(pages, last=F.max("page"))
    current_and_previous = F.explode(
        F.sequence(F.greatest(F.col("page") - 1, F.lit(0)), "page")
    )
    adjacent_pairs = pages.select(
        "neighbourhood",
        current_and_previous.alias("left"),
        F.col("page").alias("right"),
    )
    edges = _compute_similarity_edges(
        paged_docs, adjacent_pairs, similarity, spanning=True
    )

    if metrics["last"]:
        multi_page_neighbourhoods = (
            pages.where("page > 0").select("neighbourhood").distinct()
        )
        clustered_docs = assign_pages(
            _assign_clusters(
                broadcast_or_salted_join(
                    candidates.drop("class_id"),
                    multi_page_neighbourhoods,
                    "neighbourhood",
                ),
                edges,
            )
        )
        edges = edges.union(
            _compute_similarity_edges(
                clustered_docs,
                find_candidate_page_pairs(clustered_docs, similarity),
                similarity,
                spanning=True,
            )
        )
    return NearDuplicates(
        _assign_clusters(shingle_counts, edges).withColumnRenamed(
            "class_id", "component_id"
        ),
        edges,
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return all similar pairs (doc_id < other_id, n_common, n_either). A group of n copies yields n(n-1)/2 pairs."""
    paged_docs = assign_pages(_find_candidates(docs, similarity)[1])
    return _compute_similarity_edges(
        paged_docs,
        find_candidate_page_pairs(paged_docs, similarity),
        similarity,
        spanning=False,
    )


def _find_candidates(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return every document's shingle count, and the documents that have neighbours as singleton clusters."""
    texts = select_texts_by_id(docs)
    stats = ShingleStats(texts, similarity)
    candidates = materialize_as_parquet(
        join_by_doc_id(texts, stats.neighbourhoods()), "neighbours"
    )
    return stats.sizes, candidates.withColumn("class_id", F.col("doc_id"))


def _assign_clusters(df: DataFrame, edges: DataFrame) -> DataFrame:
    clusters = connected_components(edges.select("doc_id", "other_id")).toDF(
        "doc_id", "class_id"
    )
    return broadcast_or_salted_join(df, clusters, "doc_id", how="left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )


def _compute_similarity_edges(
    paged_docs: DataFrame,
    page_pairs: DataFrame,
    similarity: Similarity,
    *,
    spanning: bool
) -> DataFrame:
    exploded_pairs = page_pairs.withColumn(
        "page", F.explode(F.array_distinct(F.array("left", "right")))
    )
    page_pair_docs = broadcast_or_salted_join(
        paged_docs, exploded_pairs, "neighbourhood", "page"
    )
    edges = map_groups(
        page_pair_docs,
        page_pairs.columns,
        partial(_join_pages, similarity, spanning),
        _SIMILAR_PAIRS_SCHEMA,
    )
    return materialize_as_parquet(edges, "links")


def _join_pages(similarity: Similarity, spanning: bool, pages: pa.Table) -> Columns:
    shingle_sets = ShingleSets(pages["text"], similarity.n_words)
    leaf_signatures = Signatures.of(shingle_sets)
    doc_ids = pages["doc_id"].to_numpy()
    page_numbers = {pages[side][0].as_py() for side in ("left", "right")}
    indices_per_page = [
        np.flatnonzero(pages["page"].to_numpy() == page_number)
        for page_number in page_numbers
    ]
    _, cluster_labels = np.unique(pages["class_id"].to_numpy(), return_inverse=True)
    edges = []
    if all(len(indices) for indices in indices_per_page):
        trees = [
            SignatureTree(shingle_sets, leaf_signatures, indices)
            for indices in indices_per_page
        ]
        for left, right in find_candidate_pairs(
            trees[0], trees[-1], similarity, cluster_labels
        ):
            overlap = shingle_sets.overlap(left, right)
            if similarity.is_reached(*overlap):
                edges.append((*sorted((doc_ids[left], doc_ids[right])), *overlap))
                if spanning:
                    cluster_labels[cluster_labels == cluster_labels[right]] = (
                        cluster_labels[left]
                    )
    return list(np.array(edges, np.int64).reshape(-1, 4).T)
