"""Near-duplicate detection using a Jaccard self-join on word shingles.

1. Documents with identical shingle sets collapse to one representative, so exact duplicates add no comparisons.
2. ``chosen_paths`` assigns similar sets to common buckets, with as many repetitions as the target recall requires.
3. ``dense_groups`` removes each large group of near duplicates from all its buckets and computes its links once.
4. The remaining sets in each bucket are compared exactly. A link is counted only in the first bucket its endpoints
   share, and a bucket whose sets are all contained in a larger bucket is skipped.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import assign, named_columns
from claimrisk.llm.arrays import RaggedArray, to_binary_array
from claimrisk.llm.batches import (
    SMALL_BATCH_BYTES,
    Columns,
    with_shuffle_cleanup,
    select_versioned_texts,
    map_texts,
    sanitized_text,
)
from claimrisk.llm.chosen_paths import SAMPLED_TOKENS, ChosenPathConfig, assign_buckets
from claimrisk.llm.dense_groups import DenseGroups
from claimrisk.llm.set_tiles import TileSets, links_in_tiles
from claimrisk.llm.shingles import (
    compute_fingerprints,
    minhash_signatures,
    shingle_sets,
)
from claimrisk.operators.graph.components import connected_components
from claimrisk.operators.joins import join_groups, apply_bloom_filter, union_by_name
from claimrisk.operators.ordering import latest
from claimrisk.runtime.scratch import TemporaryTables, materialize

# Removing dense groups can expose new ones. Any that remain after this many passes are compared bucket by bucket.
GROUP_PASSES = 4


def cluster_near_duplicates(
    docs: DataFrame, method: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, n_links)``: each document's cluster and the number of other documents similar to it.

    A cluster is a connected component of similar documents, identified by its smallest id. Words are lowercased and
    whitespace-delimited. A text shorter than a shingle counts as one shingle, and long texts are never truncated. Null
    and blank texts match nothing. Rows with a null id are excluded. Rows that share an id are treated as one document,
    with one of their texts chosen deterministically. Other columns are ignored, and empty input gives empty output.
    """
    return _compute_clusters(docs, method).drop("version")


def drop_near_duplicates(
    docs: DataFrame, method: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep one row, with the smallest id, per ``cluster_near_duplicates`` cluster, plus all rows with a null id."""
    duplicate_ids = docs.select("doc_id").groupBy("doc_id").count().where("count > 1")
    clusters = _compute_clusters(docs, method).join(duplicate_ids, "doc_id", "left")
    # Most rows have no duplicate text or id, so they only need an anti join with this table, which is broadcast if small.
    affected = materialize(
        clusters.where("doc_id <> class_id OR count > 1").withColumnRenamed(
            "doc_id", "id"
        )
    )
    is_affected = docs["doc_id"] == affected["id"]
    unaffected = docs.join(affected, is_affected, "left_anti")
    representatives = affected.where("id = class_id")
    if representatives.isEmpty():
        return unaffected
    is_representative = is_affected & (
        F.hash(sanitized_text(docs)) == affected["version"]
    )
    return unaffected.union(
        docs.join(representatives, is_representative, "left_semi").dropDuplicates(
            ["doc_id"]
        )
    )


def _compute_clusters(docs: DataFrame, method: ChosenPathConfig) -> DataFrame:
    texts = with_shuffle_cleanup(
        select_versioned_texts(docs).where("id IS NOT NULL"),
        batch_bytes=SMALL_BATCH_BYTES,
    )
    with TemporaryTables(docs.sparkSession) as tables:
        schema = "id long, version int, fingerprint binary, size long, sample binary"
        signatures = tables.store(
            latest(
                map_texts(texts, partial(_compute_signatures, method), schema),
                ["id"],
                "version",
            )
        )
        by_fingerprint = signatures.where("size > 0").groupBy("fingerprint")
        sets = by_fingerprint.agg(
            *named_columns(
                first="min(struct(id, version, size, sample))", copies="count(*)"
            )
        )
        sets = tables.store(sets.select("fingerprint", "first.*", "copies"))

        links = _links(texts, sets, method, tables)
        linked_sets = links.groupBy("id").agg(*named_columns(links="sum(links)"))
        linked_sets = linked_sets.join(
            connected_components(links.selectExpr("id AS src", "root AS dst")), "id"
        )
        cluster_columns = named_columns(
            class_id="coalesce(component, id)", n_links="zeroifnull(links) + copies - 1"
        )
        set_clusters = sets.join(linked_sets, "id", "left").select(
            "fingerprint", "copies", *cluster_columns
        )
        members = signatures.select("id", "version", "fingerprint", "size")
        clustered = join_groups(
            members.where("size > 0"),
            tables.store(set_clusters),
            "fingerprint",
            "inner",
            size="copies",
            row_key="id",
        )
        all_docs = union_by_name(
            [clustered, assign(members.where("size = 0"), class_id="id", n_links="0L")]
        )
        return materialize(
            all_docs.selectExpr("id AS doc_id", "class_id", "n_links", "version"),
            docs.sparkSession,
        )


def _compute_signatures(method: ChosenPathConfig, batch: pa.RecordBatch) -> Columns:
    sets = shingle_sets(batch["text"], method.shingle_words)
    return {
        "id": batch["id"],
        "version": batch["version"],
        "fingerprint": to_binary_array(compute_fingerprints(sets)),
        "size": sets.lengths,
        "sample": to_binary_array(
            minhash_signatures(sets, SAMPLED_TOKENS, method.seed)
        ),
    }


def _links(
    texts: DataFrame, sets: DataFrame, method: ChosenPathConfig, tables: TemporaryTables
) -> DataFrame:
    """Return ``(id, root, links)`` rows whose edges span the clusters and whose counts sum to each set's neighbor count."""
    memberships = assign_buckets(sets, method, tables)
    link_dfs = []
    candidates = tables.store(
        sets.join(memberships.select("id").distinct(), "id").select(
            "id", "version", "copies"
        )
    )
    texts = (
        apply_bloom_filter(texts, candidates, "id")
        .join(candidates, ["id", "version"])
        .dropDuplicates(["id", "version"])
    )
    texts = tables.store(assign(texts.drop("version"), bytes="octet_length(text)"))
    for _ in range(GROUP_PASSES):
        if not (extracted := DenseGroups(texts, method, tables).take_out(memberships)):
            break
        group_members, group_links = extracted
        link_dfs.append(group_links)
        memberships = tables.store(memberships.join(group_members, "id", "left_anti"))
        oversized = memberships.where(f"sets > {method.small_bucket}")
        if oversized.isEmpty():
            break
        # Rebucket these sets: their buckets may split now that the dense groups preventing it have been removed.
        rebucketed = assign_buckets(
            tables.store(sets.join(oversized, "id", "left_semi")), method, tables
        )
        memberships = union_by_name(
            [memberships.where(f"sets <= {method.small_bucket}"), rebucketed]
        )
    return union_by_name(
        [
            *link_dfs,
            tables.store(_find_bucket_links(texts, memberships, method, tables)),
        ]
    )


def _find_bucket_links(
    texts: DataFrame,
    memberships: DataFrame,
    method: ChosenPathConfig,
    tables: TemporaryTables,
) -> DataFrame:
    buckets_per_set = memberships.groupBy("id").agg(
        *named_columns(places="collect_set(struct(sets, bucket, tokens))")
    )
    assignments = tables.store(buckets_per_set).selectExpr(
        "id", "array_max(places).bucket AS largest", "inline(places)"
    )
    num_blocks = f"int(ceil(count(*) * greatest(1 / {method.block_sets}, max(tokens / sets) / {method.block_tokens})))"
    is_covered = "min(largest) = max(largest) AND max(largest) <> bucket"
    buckets = assignments.groupBy("bucket").agg(
        *named_columns(size="count(*)", blocks=num_blocks, is_covered=is_covered)
    )
    buckets = tables.store(buckets.where("size > 1 AND NOT is_covered"))
    by_set = join_groups(
        assignments, buckets, "bucket", "inner", size="size", row_key="id"
    ).groupBy("id")
    candidate_buckets = tables.store(
        by_set.agg(*named_columns(places="collect_list(struct(bucket, blocks))"))
    )
    bucketed = texts.join(candidate_buckets, "id").selectExpr(
        "id", "copies", "text", "places.bucket AS earlier", "inline(places)"
    )
    partitioned = assign(
        bucketed,
        block="int(pmod(xxhash64(id, bucket), blocks))",
        earlier="filter(earlier, b -> b < bucket)",
    )
    return links_in_tiles(
        partitioned,
        "0",
        "blocks",
        partial(_read_shingle_sets, method),
        method.threshold,
    )


def _read_shingle_sets(method: ChosenPathConfig, batch: pa.RecordBatch) -> TileSets:
    sets = shingle_sets(batch["text"], method.shingle_words)
    return TileSets(
        sets,
        sets.lengths,
        np.zeros(len(batch)),
        RaggedArray.from_arrow(batch["earlier"]),
    )
