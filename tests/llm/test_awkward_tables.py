"""Contract tests for column-adding operators: nulls, duplicates, name collisions, empty input."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from revtide.llm.extraction.main_text import extract_main_text, starter_labeller
from revtide.llm.quality import judge_quality
from revtide.llm.queries import PIECE_MODEL
from revtide.llm.secret_scan.forest import SecretForest
from revtide.llm.secret_scan.scan import redact_secrets
from revtide.llm.subwords.counting import count_tokens
from revtide.llm.subwords.encoding import encode_pieces
from revtide.llm.toxicity import ToxicityModel, score_toxicity
from revtide.llm.urls.filters import UrlFilter, judge_urls
from tests.support import assert_rows_equal, make_df

SCHEMA = "doc_id bigint, body string"
INTERNAL_COLUMN_NAMES = [
    "_computed_0",
    "_parts_0",
    "features",
    "row",
    "digest",
    "fingerprint",
    "a.b",
]

# Maps each operator to one of its output columns and that column's value for null text.
RESULTS_FOR_NULL = {
    "encode": ("ids", []),
    "count": ("n_tokens", 0),
    "urls": ("verdict", "allow"),
    "quality": ("kept", False),
    "extract": ("text", ""),
    "secrets": ("n_secrets", 0),
    "toxicity": ("predicted", 0),
}

pytestmark = pytest.mark.parametrize("name", RESULTS_FOR_NULL)


@pytest.fixture(scope="module")
def operators(spark, tokenizers):
    rules_df = make_df(
        spark, "host string, path string, verdict string", [("net", "/", "block")]
    )
    non_toxic_model = ToxicityModel(np.array([7]), np.ones(1), np.ones(1), bias=-3.0)
    tokenizer_kwargs = {"model_file": tokenizers / PIECE_MODEL, "text_column": "body"}
    return {
        "encode": partial(encode_pieces, **tokenizer_kwargs, chunk_chars=20),
        "count": partial(count_tokens, **tokenizer_kwargs),
        "urls": partial(
            judge_urls, url_filter=UrlFilter.build(rules_df), url_column="body"
        ),
        "quality": partial(judge_quality, text_column="body"),
        "extract": partial(
            extract_main_text, labeller=starter_labeller(), html_column="body"
        ),
        "secrets": partial(
            redact_secrets, forest=SecretForest(("features[0]",)), text_column="body"
        ),
        "toxicity": partial(score_toxicity, model=non_toxic_model, text_column="body"),
    }


def test_preserves_input_and_overwrites_conflicting_column(spark, operators, name):
    output_column, null_result = RESULTS_FOR_NULL[name]
    rows = [
        (None, None),
        (1, None),
        (1, None),
        *[(2, "the same words in two rows")] * 2,
    ]
    extra_columns = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, output_column.upper()], F.lit("mine")
    )
    result = operators[name](
        make_df(spark, SCHEMA, rows).coalesce(1).withColumns(extra_columns)
    ).toArrow()
    passthrough = result.select(["doc_id", "body", *INTERNAL_COLUMN_NAMES])
    assert_rows_equal(
        passthrough, [(*row, *["mine"] * len(INTERNAL_COLUMN_NAMES)) for row in rows]
    )
    assert [
        row[output_column] for row in result.to_pylist() if row["body"] is None
    ] == [null_result] * 3
    assert output_column.upper() not in result.column_names


def test_empty_input_returns_empty_result(spark, operators, name):
    result = operators[name](make_df(spark, SCHEMA, [])).toArrow()
    assert result.num_rows == 0 and RESULTS_FOR_NULL[name][0] in result.column_names
