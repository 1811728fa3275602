"""Scan documents for secrets entirely in the JVM, without shuffling document text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtide.llm.batches import sanitize_text, unique_column_name
from revtide.llm.secret_scan.candidates import split_at_candidates
from revtide.llm.secret_scan.features import features
from revtide.llm.secret_scan.forest import SecretForest

MASK = "[REDACTED]"


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    text_column: str = "text",
    path_column: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace every secret in the text with ``MASK`` and add ``n_candidates`` and ``n_secrets``.

    Candidates scoring at least ``min_score`` are secrets. All other text is unchanged. Null text
    stays null, and both counts are 0 for null or empty text. A null path is treated as empty.
    """
    scored_df, parts_col = _score_candidates(
        docs, forest, text_column, _path(path_column)
    )

    def is_secret(part: Column) -> Column:
        return part["score"] >= min_score

    def redact_part(part: Column) -> Column:
        return F.concat_ws(
            "", part["gap"], F.when(is_secret(part), MASK).otherwise(part["value"])
        )

    n_secrets = F.size(F.filter(parts_col, is_secret))
    redacted = F.array_join(F.transform(parts_col, redact_part), "")
    return scored_df.withColumns(
        {
            text_column: F.when(n_secrets > 0, redacted).otherwise(F.col(text_column)),
            "n_candidates": (F.size(parts_col) - 1).cast("long"),
            "n_secrets": n_secrets.cast("long"),
        }
    ).drop(parts_col)


def find_secrets(
    docs: DataFrame,
    forest: SecretForest,
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Return one row per candidate for review: (doc_id, path, start, value, before, after, score).

    ``start`` is the value's zero-based offset in code points. The output contains plaintext
    secrets. Add an ``is_secret`` label to use it for retraining. Only candidates are shuffled.
    """
    path = _path(path_column)
    scored_df, parts_col = _score_candidates(docs, forest, text_column, path)
    row_id = F.monotonically_increasing_id().alias("row")
    doc_window = Window.partitionBy("row").orderBy("position")
    return (
        scored_df.select("doc_id", path.alias("path"), row_id, parts_col)
        .select("*", F.posexplode_outer(parts_col).alias("position", "part"))
        .selectExpr("doc_id", "path", "row", "position", "part.*")
        .withColumn("advance", F.length("gap") + F.length("value"))
        .filter("value IS NOT NULL")
        .withColumn("start", F.sum("advance").over(doc_window) - F.length("value"))
        .select("doc_id", "path", "start", "value", "before", "after", "score")
    )


def _path(column: str | None) -> Column:
    return sanitize_text(column) if column else F.lit("")


def _score_candidates(
    docs: DataFrame, forest: SecretForest, text_column: str, path: Column
) -> tuple[DataFrame, str]:
    """Add a column of scored candidates and return the DataFrame and that column's name."""
    parts_col = unique_column_name(docs, "parts")
    features_col = unique_column_name(docs, "described")

    def extract_features(part: Column) -> Column:
        return F.when(part["value"].isNotNull(), F.array(*features(part, path)))

    scores = F.expr(
        f"transform({features_col}, features -> IF(isnull(features), NULL, {forest.score_sql}))"
    )
    scored_parts = F.zip_with(
        parts_col, scores, lambda part, score: part.withField("score", score)
    )
    scored_df = (
        docs.withColumn(parts_col, split_at_candidates(sanitize_text(text_column)))
        .withColumn(features_col, F.transform(parts_col, extract_features))
        .withColumn(parts_col, scored_parts)
        .drop(features_col)
    )
    return scored_df, parts_col
