"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's full output, which is written to shared storage between
stages. Every stage except the last preserves its input columns, so extra columns pass through
regardless of their names. Null and empty texts are removed by the quality filter, duplicate rows
are removed by deduplication, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.llm.jaccard.join import drop_near_duplicates
from revtide.llm.packing.pieces import tokenize_into_pieces
from revtide.llm.packing.sequences import pack_pieces
from revtide.llm.quality import judge_quality
from revtide.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_documents,
    read_table,
    resolve_tokenizer_file,
)
from revtide.llm.secret_scan.forest import train_secret_forest
from revtide.llm.secret_scan.scan import redact_secrets
from revtide.llm.secret_scan.starter import generate_synthetic_findings
from revtide.llm.toxicity import score_toxicity, train_toxicity
from revtide.session import get_spark_session
from revtide.storage.tables import create_scratch_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return judge_quality(_pack_input_columns(docs)).filter("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    training_dfs = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    scored_df = score_toxicity(_pack_input_columns(docs), train_toxicity(*training_dfs))
    return scored_df.filter("predicted = 0").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the modified documents."""
    model = train_secret_forest(generate_synthetic_findings(spark))
    input_df = _pack_input_columns(docs).withColumn("path", F.col("row.source"))
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    redacted_df = redact_secrets(input_df, model, path_column="path")
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, checksum and packed position."""
    texts_df = docs.select("doc_id", "text")
    tokenizer = resolve_tokenizer_file(PACKING_TOKENIZER)
    chunks_df = tokenize_into_pieces(
        texts_df, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(chunks_df, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    scratch_table = create_scratch_table(spark)
    for _, stage in cleaning_stages:
        docs = scratch_table.replace(stage(spark, docs, sf_dir)).read()
    return final_stage(spark, docs, sf_dir)


def _pack_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that an operator's output cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--source", required=True, help="folder of the documents and labels tables"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the packed pieces"
    )
    args = parser.parse_args()
    run(get_spark_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
