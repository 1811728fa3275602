import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from revtide.llm.queries import PACKING_TOKENIZER
from revtide.llm.secret_scan.scan import MASK
from tests.llm.support import collect_column_by_id, generate_text, write_table

# The insult and the token are synthetic test values.
INSULT = " zorblax zorblax zorblax"
TOKEN = "3f9c1e7ab2d84c60915e7d2fa8b4c3e01d6a9f57"

CLEAN = [generate_text(80, seed) for seed in range(100)] + [
    f'{generate_text(80, 100)} token = "{TOKEN}"'
]
DUPLICATES = [CLEAN[0], CLEAN[1].upper(), f"{CLEAN[2]} postscript"]
TOXIC = [generate_text(80, seed) + INSULT for seed in range(200, 230)]
LOW_QUALITY = [None, "", "too short", "again and " * 90]


def write_corpus(data_dir, texts):
    doc_ids = pa.array(range(len(texts)), pa.int64())
    text_array = pa.array(texts, pa.string())
    toxic_labels = pa.array([int(text in TOXIC) for text in texts], pa.int32())
    write_table(data_dir, "labels", doc_id=doc_ids[::2], toxic=toxic_labels[::2])
    null_strings = pa.nulls(len(texts), pa.string())
    lengths = pa.array([text and len(text) or None for text in texts], pa.int64())
    conflicting_columns = dict.fromkeys(
        ["kept", "score", "row", "path", "n_secrets", "length"], doc_ids
    )
    columns = {
        "doc_id": doc_ids,
        "text": text_array,
        "lang": null_strings,
        "source": null_strings,
        "n_chars": lengths,
    }
    return write_table(data_dir, "documents", **columns, **conflicting_columns)


@pytest.fixture
def stage_inputs(monkeypatch):
    inputs = {}

    def wrap_stage(name, stage):
        def capture_input_and_run(spark, docs_df, data_dir):
            inputs[name] = spark.createDataFrame(docs_df.toArrow())
            return stage(spark, docs_df, data_dir)

        return name, capture_input_and_run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return inputs


def test_each_stage_outputs_expected_documents(
    spark, tokenizers, tmp_path, stage_inputs
):
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, CLEAN + DUPLICATES + TOXIC + LOW_QUALITY)
    )

    redacted = [text.replace(TOKEN, MASK) for text in CLEAN]
    expected_texts = [CLEAN + DUPLICATES + TOXIC, CLEAN + DUPLICATES, CLEAN, redacted]
    raw_df, *downstream_dfs = stage_inputs.values()
    assert [collect_column_by_id(df, "text") for df in downstream_dfs] == expected_texts
    assert all(df.dtypes == raw_df.dtypes for df in downstream_dfs)
    assert (
        downstream_dfs[-1]
        .filter("n_chars != length(text) OR kept != doc_id OR row != doc_id")
        .isEmpty()
    )

    tokenizer = Tokenizer.from_file(str(tokenizers / PACKING_TOKENIZER))
    expected_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in redacted
    ]
    assert [
        np.frombuffer(buf, "<u4").tolist()
        for buf in collect_column_by_id(packed_df, "ids")
    ] == expected_ids


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
