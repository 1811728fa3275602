import base64
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from revtide.llm.__main__ import main
from revtide.llm.quality import judge_quality
from revtide.llm.queries import quality_verdicts, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_text,
    read_column,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_brute_force(spark, sample_source):
    repetition_cases = [
        "a " * 8,
        "a " * 9,
        "a b " * 5,
        "same\nsame\r\nsame\n \n \nsame ",
        generate_text(150_000),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetition_cases,
        *read_column(sample_source, "documents", "text"),
    ]
    metrics_df = judge_quality(documents(spark, texts)).select(
        "doc_id", *BASE_METRIC_COLUMNS
    )
    assert_rows_equal(
        metrics_df, [(i, *brute_force_metrics(text)) for i, text in enumerate(texts)]
    )


def test_assigns_expected_rejection_reasons(spark):
    noise = base64.b64encode(Random(0).randbytes(6_000)).decode()
    noise = " ".join(noise[i : i + 70] for i in range(0, len(noise), 70))
    repetitive_text = " ".join(
        word for word in generate_text(200).split() for _ in range(6)
    )
    passage = generate_text(15, seed=1)
    cjk_text = " ".join(
        "".join(chr(0x4E00 + Random(10 * w + c).randrange(900)) for c in range(9))
        for w in range(40)
    )
    expected_reasons = {
        generate_text(19): "too_short",
        generate_text(20): None,
        generate_text(30_000): None,
        cjk_text: None,
        f"{passage} {generate_text(70, 2)} {passage}": None,
        f"{passage} {generate_text(69, 2)} {passage}": "repeated_words",
        repetitive_text: "repetitive",
        noise: "incompressible",
        f"{repetitive_text} {noise}": "bad_chunks",
    }
    result_df = judge_quality(documents(spark, expected_reasons))
    assert collect_column_by_id(result_df, "reason") == list(expected_reasons.values())
    assert collect_column_by_id(result_df, "kept") == [
        reason is None for reason in expected_reasons.values()
    ]


def test_compression_thresholds_keep_documents_labelled_good(spark, sample_source):
    good_labels_df = read_table(spark, sample_source, "labels").filter("quality = 1")
    passed_df = (
        quality_verdicts(spark, sample_source)
        .join(good_labels_df, "doc_id")
        .filter("NOT base_failed")
    )
    kept_flags = collect_column_by_id(passed_df, "kept")
    assert len(kept_flags) > 100 and all(kept_flags)


def test_filter_evaluates_python_udf_once_without_shuffle(spark, sample_source):
    plan = get_physical_plan(quality_verdicts(spark, sample_source).filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "struct<doc_id:bigint,text:string>" in plan


def test_invalid_utf8_counts_as_replacement_character(spark):
    docs_df = spark.range(1).select(
        F.unhex(F.lit("61FF2062")).cast("string").alias("text")
    )
    assert_rows_equal(judge_quality(docs_df).select("n_words", "word_chars"), [(2, 3)])


def test_cli_writes_one_verdict_per_document(spark, sample_source, tmp_path):
    main(["quality_verdicts", "--source", sample_source, "--output", f"{tmp_path}/out"])
    input_count = read_table(spark, sample_source, "documents").count()
    assert spark.read.parquet(f"{tmp_path}/out").count() == input_count
