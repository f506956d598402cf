"""Per-stage and end-to-end tests of the corpus pipeline. The injected spam and credential are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from claimrisk.llm.queries import TOKENIZER
from claimrisk.llm.tokens import resolve_tokenizer_path
from claimrisk.runtime.scratch import materialize
from tests.llm.corpora import documents, generate_words, text

pytestmark = pytest.mark.overlapped


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {n: text(n, 120) for n in range(90)}
    spam_texts = {n: "### CLICK!! ".join(generate_words(n, 90)) for n in range(90, 130)}
    long_text = text(300, 150_000)
    injected_texts = {
        200: clean_texts[1],
        201: f"{clean_texts[2]} kalo",
        202: f"{text(202, 99)} {text(999, 20)}",
        203: f"{text(203, 120)} password=madeup123",
        # The content that triggers each stage is at the end of a very long text.
        300: f"{long_text} password=madeup123",
        301: f"{long_text} kalo",
        302: f"{text(302, 150_000)} {text(999, 20)}",
        303: text(303, 2_000) + "### CLICK!! ".join(generate_words(303, 80_000)),
        304: f"{long_text[:200_000]} {text(304, 120_000)}",
    }
    texts = clean_texts | spam_texts | injected_texts
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "n_chars": list(map(len, texts.values())),
        },
        "labels": {"doc_id": range(130), "quality": [1] * 90 + [0] * 40},
        "benchmark": {"item_id": [1], "text": [text(999, 20)]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected = []
    for doc_id in [*clean_texts, 203, 300, 304]:
        redacted_text = texts[doc_id].replace("madeup123", "[REDACTED]")
        ids = np.array(
            [*tokenizer.encode(redacted_text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        ]
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        sorted(packed_df.select("doc_id", "start", "ids_crc32").collect()) == expected
    )


@pytest.mark.parametrize(
    ("rows", "packed"),
    [
        ([], []),
        (
            [(1, None), (2, ""), (None, None), (3, "A"), (3, "A"), (4, "a")],
            [1, 2, 3, None],
        ),
    ],
)
def test_all_stages_handle_edge_case_rows(spark, sample_dir, rows, packed):
    input_df = documents(spark, rows, clashing=True).selectExpr(
        "*", "bigint(NULL) AS n_chars", "string(NULL) AS lang"
    )
    docs_df = input_df
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, sample_dir))
    assert sorted((row.doc_id for row in docs_df.collect()), key=str) == packed
