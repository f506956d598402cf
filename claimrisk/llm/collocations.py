"""Mine the top collocations per language using best-first branch and bound.

A phrase that occurs ``a`` times and is split into parts that occur ``l`` and ``r`` times has a Dice score of
``2a / (l + r)``; its score is the minimum over all splits. Phrases form a prefix tree. No descendant of a phrase occurs
more often than the phrase itself, and no suffix occurs less often than its full phrase. So, with ``w`` the count of
the first word, ``2a / (w + a)`` is an upper bound on the score of a phrase and of all its descendants.

All bigrams are counted first and form the initial frontier. Each round takes the frontier phrases with the highest
bounds and counts, in one pass over the corpus, their one-word extensions to the left and right. This adds their
children to the frontier and determines whether they are themselves fragments of a longer phrase. Nodes that can no
longer beat or tie the last of their language's current top k are pruned. The search ends when the frontier is empty.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import assign, named_columns, explode_rows
from claimrisk.llm.batches import with_shuffle_cleanup, sanitized_text
from claimrisk.llm.phrases import PhraseCounter
from claimrisk.llm.tallies import Tally
from claimrisk.operators.joins import lookup_join, union_by_name
from claimrisk.operators.ordering import top_per_group
from claimrisk.runtime.scratch import TemporaryTables, materialize

log = logging.getLogger(__name__)

UNKNOWN_LANGUAGE = "und"
# Scores are fixed-point integers, in millionths.
SCORE_SCALE = 1_000_000

_ROUND_GROWTH_FACTOR = 4
_WORD_COUNT_EXPR = "size(split(phrase, ' '))"
_SCORE_COLUMNS = ("lang", "phrase", "a", "l", "r", "score")


@dataclass(frozen=True)
class Search:
    """Phrase selection criteria, and the number of phrases expanded per round.

    A candidate has 2 to ``max_words`` words and at least ``min_count`` occurrences. It is dropped as a fragment if a
    longer candidate that contains it accounts for at least ``fragment_percent`` of its occurrences.
    ``first_round`` and ``largest_round`` are the initial and maximum round sizes; they do not affect the result.
    """

    top: int = 2_000
    max_words: int = 4
    min_count: int = 30
    fragment_percent: int = 80
    first_round: int = 1 << 17
    largest_round: int = 1 << 22


def mine_collocations(docs: DataFrame, config: Search = Search()) -> DataFrame:
    """Return each language's top phrases as ``(lang, rank, phrase, a, l, r, n, score)``, from ``lang`` and ``text``.

    Texts are read in full, with A to Z lowercased; see ``phrases`` for word and phrase boundaries. ``n`` is the
    language's total word count, and ``l`` and ``r`` come from the lowest-scoring split, the earliest on ties. Phrases
    are ranked by score, then by ``a``, both descending, then by their UTF-8 bytes. All arithmetic is exact.

    A null language becomes ``und``. Null and empty texts contribute no words, and duplicate rows are each counted.
    Extra columns are ignored, and empty input returns no rows. The input is scanned once per round, so pass a
    materialized table.
    """
    lang = F.coalesce(
        F.make_valid_utf8(docs["lang"].cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    # Enable the window group limit for any k, so that each task shuffles only its local top k.
    spark_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": str(config.top)}
    texts = with_shuffle_cleanup(
        docs.select(lang.alias("lang"), sanitized_text(docs).alias("text")), spark_conf
    )
    with TemporaryTables(docs.sparkSession) as tables:
        counter = PhraseCounter(texts, config.min_count, Tally.for_texts(texts), tables)
        base_counts = counter.words_and_pairs()
        nodes = tables.store(
            _score_phrases(base_counts.where(f"{_WORD_COUNT_EXPR} = 2"), base_counts)
        )
        top_k, frontier = _prune_candidates([], nodes, config, tables)
        round_size = min(config.first_round, config.largest_round)
        while size := frontier.count():
            log.info(
                "collocations: expanding %d of the %d phrases in the frontier",
                min(size, round_size),
                size,
            )
            selected = (
                frontier
                if size <= round_size
                else tables.store(_select_top_frontier(frontier, size, round_size))
            )
            extensions = counter.extensions(_with_suffixes(selected))
            children = tables.store(
                _score_phrases(
                    _filter_children(selected, extensions),
                    union_by_name([base_counts, extensions]),
                )
            )
            pending = frontier.join(selected, ["lang", "phrase"], "left_anti")
            finalized = [top_k, _drop_fragments(selected, extensions, config)]
            top_k, frontier = _prune_candidates(
                finalized, union_by_name([pending, children]), config, tables
            )
            tables.discard(extensions)
            round_size = min(round_size * _ROUND_GROWTH_FACTOR, config.largest_round)
        totals = base_counts.where("phrase = ''").selectExpr("lang", "f AS n")
        ranked = assign(top_k.join(totals, "lang"), rank="bigint(item_no)")
        return materialize(
            ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"),
            docs.sparkSession,
        )


def dice_score(phrase_count: str, left_count: str, right_count: str) -> str:
    """Return the SQL expression for a phrase's Dice score, rounded down, from its count and those of its two parts."""
    return f"cast({phrase_count} AS decimal(19)) * {2 * SCORE_SCALE} div (cast({left_count} AS decimal(19)) + {right_count})"


def _first_words(count: str) -> str:
    return f"substring_index(phrase, ' ', {count})"


def _last_words(count: str) -> str:
    return f"substring_index(phrase, ' ', -({count}))"


def _score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each phrase's lowest-scoring split and upper ``bound``, using the ``counts`` of all its parts."""
    splits = assign(
        phrases.selectExpr("lang", "phrase", "f AS a"),
        cut=f"explode(sequence(1, {_WORD_COUNT_EXPR} - 1))",
    )
    sides = explode_rows(
        {"is_first": "true", "part": _first_words("cut")},
        {"is_first": "false", "part": _last_words(f"{_WORD_COUNT_EXPR} - cut")},
    )
    # Phrases never contain a period, so it is a safe delimiter for a composite join key of phrase and language.
    parts = assign(splits.select("*", sides), part="concat(part, '.', lang)")
    part_counts = lookup_join(
        parts,
        counts.selectExpr("concat(phrase, '.', lang) AS part", "f"),
        "part",
        row_key="phrase",
    )
    by_split = part_counts.repartition("lang", "phrase").groupBy(
        "lang", "phrase", "a", "cut"
    )
    split_counts = by_split.agg(
        *named_columns(
            l="max(f) FILTER (WHERE is_first)", r="max(f) FILTER (WHERE NOT is_first)"
        )
    )
    min_split = f"min(struct({dice_score('a', 'l', 'r')} AS score, cut, l, r))"
    scored = split_counts.groupBy("lang", "phrase", "a").agg(
        *named_columns(weakest=min_split, bound=dice_score("a", "max(l)", "a"))
    )
    return scored.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score", "bound"
    )


def _prune_candidates(
    finalized: list[DataFrame],
    nodes: DataFrame,
    config: Search,
    tables: TemporaryTables,
) -> tuple[DataFrame, DataFrame]:
    """Return the top k of the ``finalized`` phrases and maximum-length ``nodes``, and the nodes that could enter it."""
    candidates = union_by_name(
        [*finalized, nodes.where(f"{_WORD_COUNT_EXPR} = {config.max_words}")]
    ).select(*_SCORE_COLUMNS)
    top_k = tables.store(
        top_per_group(
            candidates, ["lang"], config.top, [F.desc("score"), F.desc("a"), "phrase"]
        )
    )
    cutoffs = top_k.where(f"item_no = {config.top}").selectExpr(
        "lang", "array(score, a) AS to_beat"
    )
    expandable = lookup_join(
        nodes.where(f"{_WORD_COUNT_EXPR} < {config.max_words}"),
        cutoffs,
        "lang",
        row_key="phrase",
    )
    return top_k, tables.store(
        expandable.where("to_beat IS NULL OR array(bound, a) >= to_beat").drop(
            "to_beat"
        )
    )


def _select_top_frontier(
    frontier: DataFrame, frontier_size: int, limit: int
) -> DataFrame:
    # Prefilter by an approximate quantile to drop most of a large frontier before the global sort and limit.
    (cutoff,) = frontier.approxQuantile(
        "bound", [1 - limit / frontier_size], limit / frontier_size / 100
    )
    return (
        frontier.where(f"bound >= {cutoff}")
        .orderBy(F.desc("bound"), F.desc("a"))
        .limit(limit)
    )


def _with_suffixes(selected: DataFrame) -> DataFrame:
    """Return the phrases and their suffixes of two or more words, whose extensions are the children's right parts."""
    return selected.select(
        *named_columns(
            phrase=f"explode(transform(sequence(2, {_WORD_COUNT_EXPR}), kept -> {_last_words('kept')}))"
        )
    )


def _filter_children(selected: DataFrame, extensions: DataFrame) -> DataFrame:
    parents = selected.selectExpr("lang", "phrase AS parent")
    return assign(extensions, parent=_first_words(f"{_WORD_COUNT_EXPR} - 1")).join(
        parents, ["lang", "parent"], "left_semi"
    )


def _drop_fragments(
    selected: DataFrame, extensions: DataFrame, config: Search
) -> DataFrame:
    """Drop phrases that are fragments of a longer candidate.

    Checking one-word extensions is enough: a fragment of any candidate is also a fragment of one of those.
    """
    subphrases = f"explode(array({_first_words(f'{_WORD_COUNT_EXPR} - 1')}, {_last_words(f'{_WORD_COUNT_EXPR} - 1')}))"
    max_counts = (
        extensions.select("lang", "f", *named_columns(phrase=subphrases))
        .groupBy("lang", "phrase")
        .agg(*named_columns(most="max(f)"))
    )
    is_standalone = f"cast(most AS decimal(19)) * 100 < cast(a AS decimal(19)) * {config.fragment_percent}"
    return selected.join(max_counts, ["lang", "phrase"], "left").where(
        f"most IS NULL OR {is_standalone}"
    )
