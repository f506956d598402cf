"""Tests of the memory a Python worker retains after tokenizing and mapping texts."""

import gc
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from claimrisk.llm import batches
from claimrisk.llm.queries import TOKENIZER
from claimrisk.llm.tokens import Encoder, tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.corpora import documents, text


def test_workers_do_not_retain_encoders_in_later_jobs(spark):
    def count_live_encoders(input_batches):
        list(input_batches)
        gc.collect()
        yield pa.record_batch(
            {"live": [sum(type(obj).__name__ == "Encoder" for obj in gc.get_objects())]}
        )

    num_tasks = 4 * spark.sparkContext.defaultParallelism
    docs_df = documents(
        spark, [(n, text(n, 20)) for n in range(num_tasks)]
    ).repartition(num_tasks)
    assert (
        len(
            tokenize_into_pieces(
                docs_df, resolve_tokenizer_path(TOKENIZER), 2048, 0
            ).collect()
        )
        == num_tasks
    )
    encoder_counts = (
        spark.range(0, num_tasks, 1, num_tasks)
        .mapInArrow(count_live_encoders, "live long")
        .collect()
    )
    assert {row.live for row in encoder_counts} == {0}


def test_full_word_cache_stays_under_90_mb():
    encoder = Encoder(
        Path(resolve_tokenizer_path(TOKENIZER)).read_text(encoding="utf-8")
    )
    assert (
        sum(
            value.nbytes
            for value in vars(encoder).values()
            if isinstance(value, np.ndarray)
        )
        < 90e6
    )


def test_large_token_ids_and_long_words_are_not_truncated():
    # Synthetic vocabulary in which one token id needs more than 16 bits.
    tokenizer = Tokenizer(models.BPE({"a": 1, "b": 70_000}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = [f"b {'a' * count} ab" for count in (254, 255, 256, 257, 600)]
    expected = [encoding.ids for encoding in tokenizer.encode_batch(texts)]
    encoder = Encoder(tokenizer.to_str(), slots=64, capacity=2_000)
    for _ in range(3):
        assert encoder.encode(pa.array(texts)).to_arrow().to_pylist() == expected


def test_memory_is_released_only_after_large_task(monkeypatch):
    release_calls = []
    monkeypatch.setattr(batches, "release_memory", lambda: release_calls.append(True))
    small_batch, large_batch = (
        pa.record_batch({"text": ["x" * size]}) for size in (10, batches.PORTION_BYTES)
    )
    assert (
        list(batches._iter_and_release_memory(iter([small_batch]))) == [small_batch]
        and not release_calls
    )
    assert list(batches._iter_and_release_memory(iter([large_batch, small_batch]))) == [
        large_batch,
        small_batch,
    ] and release_calls == [True]
