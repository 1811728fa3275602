"""Test secret detection and redaction. All credentials are synthetic, from a seeded RNG."""

import re
import string
from random import Random

import pytest
from pyspark.sql import functions as F

from revtide.llm.queries import redacted_documents
from revtide.llm.secret_scan.forest import train_secret_forest
from revtide.llm.secret_scan.scan import MASK, find_secrets, redact_secrets
from revtide.llm.secret_scan.starter import generate_synthetic_findings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_text,
    read_column,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan

HEX = "0123456789abcdef"
LETTERS = string.ascii_letters + string.digits


def random_string(length, alphabet=LETTERS, seed=0):
    return "".join(Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(generate_synthetic_findings(spark))


def test_redacts_secrets_and_preserves_surrounding_text(spark, forest):
    pem_key = f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(200)}\n-----END RSA PRIVATE KEY-----"
    cases = [
        ('so 🙂 token = "{}" and on', random_string(40, HEX)),
        ("S3_SECRET_ACCESS_KEY={}\nREGION=north", random_string(40)),
        (
            "it was {} all along",
            "AKIA" + random_string(16, string.ascii_uppercase + "234567"),
        ),
        ("clone with {}.", "ghp_" + random_string(36)),
        ("postgres://app:{}@db.example.com/shop", random_string(14)),
        ("db_password: {}\n", random_string(9) + "!7"),
        ("curl -H 'Authorization: Bearer {}' x", random_string(48)),
        ("before\n{}\nafter", pem_key),
        ("pwd={0} and pwd={0}", random_string(12, seed=1)),
    ]
    docs_df = documents(spark, [template.format(secret) for template, secret in cases])
    assert collect_column_by_id(redact_secrets(docs_df, forest), "text") == [
        t.format(MASK) for t, _ in cases
    ]


def test_false_positive_candidates_are_not_redacted(spark, forest):
    non_secrets = [
        f"fixed in commit {random_string(40, HEX)} today",
        f'sha256: "{random_string(64, HEX)}"',
        'api_key = "YOUR_API_KEY_HERE"',
        "password = ${DATABASE_PASSWORD}",
        "token = session.get_token()",
        "class AbstractSingletonProxyFactoryBean2 {}",
        "Donaudampfschifffahrtsgesellschaft",
        "order 4845168114407329 shipped",
        f'token = "{MASK}"',
    ]
    result = (
        redact_secrets(documents(spark, non_secrets + EDGE_CASE_TEXTS), forest)
        .toArrow()
        .sort_by("doc_id")
    )
    assert result["text"].to_pylist() == non_secrets + EDGE_CASE_TEXTS
    assert all(result["n_candidates"].to_pylist()[: len(non_secrets)])


def test_redacts_all_secrets_in_long_text(spark, forest):
    text = "".join(
        f'{generate_text(40, n)} secret = "{random_string(32, HEX, n)}" '
        for n in range(3_000)
    )
    (row,) = redact_secrets(documents(spark, [text]), forest).collect()
    assert (row.n_secrets, row.text) == (3_000, re.sub("[0-9a-f]{32}", MASK, text))


def test_redacts_sample_tokens_without_python_udf_or_shuffle(spark, sample_source):
    texts = read_column(sample_source, "documents", "text")
    redacted_df = redacted_documents(spark, sample_source)
    expected = [re.sub('(?i)(?<=token = ")[0-9a-f]{40}', MASK, text) for text in texts]
    assert collect_column_by_id(redacted_df, "text") == expected != texts
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(redacted_df))


def test_findings_report_offsets_in_code_points(spark, forest):
    secret = random_string(40, HEX)
    commit_hash = random_string(40, HEX, seed=1)
    text = f"🙂 commit {commit_hash} é token={secret}"
    findings_df = find_secrets(documents(spark, [text, None]), forest)
    expected = [
        (0, text.index(value), value, value == secret)
        for value in (secret, commit_hash)
    ]
    assert_rows_equal(
        findings_df.selectExpr("doc_id", "start", "value", "score >= 0.5"), expected
    )


def test_forest_learns_path_features_from_labelled_findings(spark, forest):
    rows = [
        (n, f"key={random_string(30, seed=n)}", ["app/.env", "yarn.lock"][n % 2])
        for n in range(120)
    ]
    docs_df = make_df(spark, "doc_id bigint, text string, file string", rows)
    findings_df = find_secrets(
        docs_df.where("doc_id < 100"), forest, path_column="file"
    )
    retrained_forest = train_secret_forest(
        findings_df.withColumn("is_secret", F.col("path") == "app/.env")
    )
    redacted_df = redact_secrets(
        docs_df.where("doc_id >= 100"), retrained_forest, path_column="file"
    )
    assert collect_column_by_id(redacted_df, "n_secrets") == [1, 0] * 10


def test_untrained_forest_redacts_all_candidates(spark):
    untrained_forest = train_secret_forest(generate_synthetic_findings(spark, rows=0))
    assert collect_column_by_id(
        redact_secrets(documents(spark, ["a" * 20]), untrained_forest), "text"
    ) == [MASK]
