"""A toxicity classifier: a factorization machine over hashed terms.

The model learns pairwise term interactions. An insult and the name of a group can thus be non-toxic separately but
toxic together, which a linear model cannot express.

Terms are lowercase words and their byte prefixes (stems), which let inflected forms share weights. Features are
binary, so one toxic sentence is not diluted by a long surrounding text. A benign word can share a prefix with an
insult by chance, but several rarely do, so the second and third distinct words with the same stem each add a term.
There is no vocabulary: the hashing trick maps every term to a slot in a table whose size is independent of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import named_columns
from claimrisk.llm.arrays import RaggedArray, mix64, concat_ranges, run_offsets
from claimrisk.llm.batches import apply_text_udf
from claimrisk.llm.factorization import FactorizationMachine, FitConfig, SparseModel
from claimrisk.llm.training import TrainingExamples, sample_weights
from claimrisk.llm.words import split_normalized_words
from claimrisk.runtime.scratch import TemporaryTables

THRESHOLD = 0.5
STEM_BYTES = (4, 5, 6, 7, 8)
WORDS_PER_STEM = 3
SHARD_BYTES = 12 << 20
_PARAMETERS_SCHEMA = "shard int, bias double, used binary, table binary"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Predicts ``base_rate`` for every text if the training data lacked either class."""

    base_rate: float
    machine: FactorizationMachine | None = None

    def score(self, docs: DataFrame) -> Column:
        """Return the probability that each row's ``text``, of any length, is toxic.

        Null and empty texts get the same score as a text with no known terms. Only ``text`` is read, so null ids and
        extra columns have no effect, and duplicate rows get equal scores. Empty input yields no scores.
        """
        if self.machine is None:
            return F.lit(self.base_rate)
        model_bc = docs.sparkSession.sparkContext.broadcast(self.machine)
        num_slots = self.machine.table.shape[1]
        return apply_text_udf(
            docs,
            lambda texts: pa.array(
                model_bc.value.probabilities(term_slots(texts, num_slots))
            ),
            "double",
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 8_000,
    fitting: FitConfig = FitConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Fit a classifier on ``labels`` ``(doc_id, label)``, where 1 is toxic and 0 is non-toxic.

    Samples at most ``examples_per_class`` documents per class, with all their terms; see ``TrainingExamples.draw``.
    The sample is split into shards of about ``shard_bytes`` of text, one model is fitted per shard, and the models are
    averaged. If a class is missing, every text is scored with the fraction of toxic labels, or 0 if there are no labels.
    """
    with TemporaryTables(docs.sparkSession) as tables:
        examples = TrainingExamples.draw(docs, labels, examples_per_class, tables)
        base_rate = examples.share_of_ones(default=0.0)
        class_sizes = examples.class_sizes
        if not all(class_sizes):
            return ToxicityModel(base_rate)
        (target_shards,) = examples.rows.selectExpr(
            f"sum(octet_length(text)) div {shard_bytes} + 1"
        ).first()
        # Assign shards round-robin within each class so that every shard contains both classes.
        num_shards = min(target_shards, examples_per_class, *class_sizes)
        shard_expr = (
            f"row_number() OVER (PARTITION BY label ORDER BY doc_id) % {num_shards}"
        )
        sharded = examples.rows.join(
            examples.rows.select("doc_id", *named_columns(shard=shard_expr)), "doc_id"
        )
        slots = apply_text_udf(
            sharded,
            lambda texts: term_slots(texts, fitting.slots).to_arrow(),
            "array<int>",
        )
        by_shard = sharded.select(
            "shard", "doc_id", "label", slots.alias("slots")
        ).groupBy("shard")
        fitted = tables.store(
            by_shard.applyInArrow(
                lambda shard: _fit_shard(shard, class_sizes, fitting),
                _PARAMETERS_SCHEMA,
            )
        )
        shard_models = (
            _read_shard(fitted.where(f"shard = {shard}"), fitting)
            for shard in range(num_shards)
        )
        return ToxicityModel(
            base_rate, FactorizationMachine.mean(shard_models, fitting)
        )


def term_slots(texts: pa.Array, num_slots: int) -> RaggedArray:
    """Hash the distinct terms of each text to feature indices in ``[0, num_slots)``."""
    terms = _hash_terms(texts)
    return RaggedArray((terms.values % num_slots).astype(np.int32), terms.offsets)


def _fit_shard(
    shard: pa.Table, class_sizes: tuple[int, int], fitting: FitConfig
) -> pa.Table:
    shard = shard.sort_by("doc_id")
    features = RaggedArray.from_arrow(shard["slots"].combine_chunks())
    labels = shard["label"].to_numpy()
    used_slots, model = FactorizationMachine.fit(
        features, labels, sample_weights(labels, class_sizes), fitting
    )
    parameters = {
        "bias": model.bias,
        "used": used_slots.astype(np.int32).tobytes(),
        "table": model.table.tobytes(),
    }
    return pa.table(
        {"shard": shard["shard"][:1]}
        | {name: [value] for name, value in parameters.items()}
    )


def _read_shard(parameters: DataFrame, fitting: FitConfig) -> SparseModel:
    _, bias, used_slots, table = parameters.first()
    weights = np.frombuffer(table, np.float32).reshape(1 + fitting.factors, -1)
    return np.frombuffer(used_slots, np.int32), FactorizationMachine(bias, weights)


def _hash_stems(texts: pa.Array) -> RaggedArray:
    """Hash each distinct word of each text, along with its prefixes."""
    words = split_normalized_words(texts)
    rows = np.repeat(np.arange(len(texts)), words.counts)
    distinct_idx = np.sort(
        np.unique(words.hashes() + mix64(rows), return_index=True)[1]
    )
    starts = words.starts[distinct_idx]
    lengths = (words.ends - words.starts)[distinct_idx]
    sizes = np.column_stack(
        [lengths, *(np.where(size < lengths, size, 0) for size in STEM_BYTES)]
    )
    word, column = np.nonzero(sizes)
    return RaggedArray(
        words.texts.hashes(starts[word], sizes[word, column]),
        np.searchsorted(distinct_idx[word], words.offsets),
    )


def _hash_terms(texts: pa.Array) -> RaggedArray:
    """Return the distinct terms of each text: each stem's hash plus the number of earlier words with that stem."""
    stems = _hash_stems(texts).ascending()
    occurrence_idx = concat_ranges(0, np.diff(run_offsets(stems.owners, stems.values)))
    return RaggedArray(
        stems.values + occurrence_idx.view(np.uint64), stems.offsets
    ).where(occurrence_idx < WORDS_PER_STEM)
