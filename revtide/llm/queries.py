"""Production configurations of each operator, run on a folder of ``<table>.parquet`` tables."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.llm.batches import repartition_for_parallelism
from revtide.llm.extraction.main_text import extract_main_text, starter_labeller
from revtide.llm.jaccard.join import jaccard_components
from revtide.llm.packing.pieces import tokenize_into_pieces
from revtide.llm.packing.sequences import pack_pieces
from revtide.llm.quality import judge_quality
from revtide.llm.search.top_k import exact_top_k
from revtide.llm.secret_scan.forest import train_secret_forest
from revtide.llm.secret_scan.scan import redact_secrets
from revtide.llm.secret_scan.starter import generate_synthetic_findings
from revtide.llm.subwords.counting import count_tokens
from revtide.llm.subwords.encoding import encode_pieces
from revtide.llm.toxicity import score_toxicity, train_toxicity
from revtide.llm.urls.filters import UrlFilter, judge_urls

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 1

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, folder, "documents"))


def resolve_tokenizer_file(name: str, tokenizer_folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_folder`` (default: $TOKENIZER_DIR)."""
    return Path(tokenizer_folder or os.environ["TOKENIZER_DIR"]) / name


def encoded_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode to the same text."""
    model_file = resolve_tokenizer_file(PIECE_MODEL, tokenizer_folder)
    docs = read_documents(spark, folder).select("doc_id", "text")
    return encode_pieces(docs, model_file, decode_again=True).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_ids",
        "decoded = coalesce(text, '') AS round_trip",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on four-word shingles."""
    docs = read_documents(spark, folder)
    return jaccard_components(docs, shingle_words=4, threshold=0.85)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page's URL and return the verdict and matching rule."""
    columns = [list(column) for column in zip(*URL_RULES, strict=True)]
    rules_df = spark.createDataFrame(
        pa.table(columns, names=["host", "path", "verdict"])
    )
    verdicts_df = judge_urls(
        read_table(spark, folder, "pages"), UrlFilter.build(rules_df)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, compression ratio and quality filter result."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    detail_cols = ["reason", "compression_ratio", "n_chunks", "n_bad_chunks"]
    return judge_quality(docs).select("doc_id", *base_cols, "kept", *detail_cols)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = repartition_for_parallelism(read_table(spark, folder, "pages"))
    extracted_df = extract_main_text(pages_df, starter_labeller())
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of every 20th ``vec_id``."""
    embeddings_df = read_table(spark, folder, "embeddings")
    return exact_top_k(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, k=20, scale=64
    )


def redacted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's redacted text with its candidate and secret counts."""
    forest = train_secret_forest(generate_synthetic_findings(spark))
    redacted_df = redact_secrets(
        read_documents(spark, folder), forest, path_column="source"
    )
    return redacted_df.select("doc_id", "n_candidates", "n_secrets", "text")


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    model_file = resolve_tokenizer_file(PIECE_MODEL, tokenizer_folder)
    return count_tokens(read_documents(spark, folder), model_file).select(
        "doc_id", "n_tokens"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    docs = read_documents(spark, folder)
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~_is_held_out())
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's position."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    tokenizer_file = resolve_tokenizer_file(PACKING_TOKENIZER, tokenizer_folder)
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksums_df = pieces_df.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return pack_pieces(checksums_df, SEQUENCE_TOKENS)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
