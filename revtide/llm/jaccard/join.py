"""Similarity join, connected components and deduplication by Jaccard similarity of word shingles.

Each document is represented by its set of ``shingle_words``-word shingles, with ASCII letters
lowercased. A shorter text yields one shingle. A null or blank text has no shingles and matches
nothing. Two documents match when their similarity is at or above the threshold, compared using
integer arithmetic. Shingles are represented by 64-bit hashes; otherwise the results are exact, and
candidate generation is never capped.

Every row is treated as a document: duplicate rows match each other, and a null id is never used as
the id of a class or component that contains a non-null id.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.llm.batches import sanitize_text
from revtide.llm.jaccard.candidates import find_all_edges, find_spanning_edges
from revtide.llm.jaccard.prefixes import meets_threshold
from revtide.llm.jaccard.profiles import build_document_profiles
from revtide.operators.graphs import connected_components
from revtide.operators.skew import splittable_join
from revtide.storage.scratch import materialize, workspace

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class JaccardJoin(NamedTuple):
    """All matches, expressed between equivalence classes of documents with identical neighbors.

    ``members`` has (doc_id, n_shingles, class_id) for every document, where class_id is the
    smallest doc_id in the class. ``links`` has (class_id, other_class_id, similarity), with the
    smaller id first: every member of one class matches every member of the other. A class whose
    members match each other, such as exact duplicates, is paired with itself.
    """

    members: DataFrame
    links: DataFrame


class _Corpus(NamedTuple):
    threshold: Fraction
    folder: str
    documents: DataFrame
    classes: DataFrame
    sets: DataFrame


def jaccard_join(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> JaccardJoin:
    """Find all matching pairs among the (doc_id, text) rows of ``docs``."""
    with _profile_corpus(docs, shingle_words, threshold) as corpus:
        links = materialize(
            find_all_edges(corpus.sets, corpus.threshold, corpus.folder), corpus.folder
        )
        for endpoint in ("high", "low"):
            class_ids = corpus.classes.selectExpr(
                f"node AS {endpoint}", f"class_id AS {endpoint}_id"
            )
            links = splittable_join(links, class_ids, [endpoint])
        inter_class_links = links.selectExpr(
            "least(high_id, low_id)", "greatest(high_id, low_id)", "similarity"
        )
        intra_class_links = corpus.classes.filter("mutual").selectExpr(
            "class_id",
            "class_id AS other_class_id",
            "shared / (2 * size - shared) AS similarity",
        )
        members = _map_classes_to_documents(corpus, corpus.classes, "class_id")
        return JaccardJoin(
            materialize(members),
            materialize(intra_class_links.union(inter_class_links)),
        )


def jaccard_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for each row.

    The component id is the smallest doc_id in the row's connected component.
    """
    with _profile_corpus(docs, shingle_words, threshold) as corpus:
        edges = find_spanning_edges(corpus.sets, corpus.threshold, corpus.folder)
        non_root_nodes = connected_components(edges)
        root_nodes = non_root_nodes.selectExpr(
            "component AS node", "component"
        ).distinct()
        connected_classes = materialize(
            corpus.classes.join(non_root_nodes.union(root_nodes), "node", "left")
            .filter("component IS NOT NULL OR mutual")
            .selectExpr("class_id", "twins", "coalesce(component, node) AS component"),
            corpus.folder,
        )
        component_ids = connected_classes.groupBy("component").agg(
            F.min("class_id").alias("component_id")
        )
        labeled_classes = splittable_join(
            connected_classes, component_ids, ["component"]
        )
        return materialize(
            _map_classes_to_documents(corpus, labeled_classes, "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns.

    Rows with the same id and text are deduplicated. Rows that share only an id are all kept if any
    of them is kept. Rows with a null id are never dropped as near duplicates.
    """
    keep_flags = (
        jaccard_components(docs, shingle_words, threshold)
        .groupBy("doc_id")
        .agg(
            F.expr("bool_or(doc_id = component_id) AS stays"),
            F.count("*").alias("rows"),
        )
    )
    if not keep_flags.filter("rows > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    duplicate_ids = keep_flags.filter("NOT stays").select("doc_id")
    return splittable_join(rows, duplicate_ids, ["doc_id"], "left_anti").select("row.*")


@contextmanager
def _profile_corpus(
    docs: DataFrame, shingle_words: int, threshold: float
) -> Iterator[_Corpus]:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be in (0, 1]"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    with workspace(docs.sparkSession) as scratch_dir, _eager_shuffle_cleanup(
        docs.sparkSession
    ):
        profiles = materialize(
            build_document_profiles(texts, shingle_words, exact_threshold), scratch_dir
        )
        members_match = meets_threshold(
            F.col("shared"), F.col("size"), F.col("size"), exact_threshold
        )
        classes = materialize(
            profiles.filter("twins IS NOT NULL")
            .groupBy("twins", "size", "shared")
            .agg(
                F.min("row").alias("node"),
                F.min("doc_id").alias("class_id"),
                ((F.count("*") > 1) & members_match).alias("mutual"),
            ),
            scratch_dir,
        )
        shingle_sets = materialize(
            profiles.filter("rarity IS NOT NULL")
            .selectExpr("row AS node", "size", "rarity", "tokens", "signatures")
            .join(classes, "node", "left_semi"),
            scratch_dir,
        )
        yield _Corpus(exact_threshold, scratch_dir, profiles, classes, shingle_sets)


def _map_classes_to_documents(
    corpus: _Corpus, classes: DataFrame, id_column: str
) -> DataFrame:
    """Assign each document its class's ``id_column`` value, falling back to its own doc_id."""
    documents = corpus.documents.selectExpr("doc_id", "size AS n_shingles", "twins")
    id_lookup = classes.select("twins", id_column)
    labeled_docs = splittable_join(
        documents.filter("twins IS NOT NULL"), id_lookup, ["twins"], "left"
    )
    all_docs = labeled_docs.unionByName(
        documents.filter("twins IS NULL"), allowMissingColumns=True
    )
    return all_docs.select(
        "doc_id", "n_shingles", F.coalesce(id_column, "doc_id").alias(id_column)
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each step is written, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
