"""Queries that run each operator with production settings over its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.sql import named_columns, quoted, explode_rows
from claimrisk.llm import quality, toxicity
from claimrisk.llm.chat import audit_conversations, format_conversations
from claimrisk.llm.collocations import mine_collocations
from claimrisk.llm.decontamination import find_overlaps
from claimrisk.llm.exact_dedup import find_duplicate_groups
from claimrisk.llm.hard_negatives import mine_hard_negatives
from claimrisk.llm.packing import PackingConfig, pack_pieces
from claimrisk.llm.repeated_passages import remove_repeated_passages
from claimrisk.llm.secret_scan import BASE_RULES, find_secret_spans
from claimrisk.llm.similarity_join import cluster_near_duplicates
from claimrisk.llm.tables import IS_HELD_OUT, read_table, read_training_labels
from claimrisk.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from claimrisk.llm.url_filter import classify_urls
from claimrisk.llm.vector_search import top_inner_products
from claimrisk.llm.vectors import quantize_embeddings
from claimrisk.runtime.scratch import TemporaryTables, materialize

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
# Crawl policy rules, as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the quality threshold."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    return _predict(docs, model.score(docs), quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it is more likely toxic than not."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, data_dir, "toxic")
    )
    return _predict(docs, model.score(docs), toxicity.THRESHOLD)


def packing_manifest(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    settings: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return each document piece's position in the training sequences, with its token ids replaced by a checksum."""
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        settings.capacity,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), settings
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_manifest`` for all documents."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and longest overlap in words.

    Rows with the same id, including a null id, all get the aggregate for that id. Items are counted by distinct id.
    """
    docs = read_table(spark, data_dir, "documents")
    overlaps_by_doc = find_overlaps(
        docs, read_table(spark, data_dir, "benchmark")
    ).groupBy(*named_columns(id="doc_id"))
    overlap_stats = overlaps_by_doc.agg(
        *named_columns(items="size(collect_set(struct(item_id)))", longest="max(words)")
    )
    return (
        docs.select("doc_id")
        .join(overlap_stats, F.expr("doc_id <=> id"), "left")
        .select(
            "doc_id",
            *named_columns(
                contaminated="items IS NOT NULL",
                n_items="coalesce(items, 0L)",
                overlap_words="coalesce(longest, 0)",
            ),
        )
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any passage of 50 or more words that appears in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a single text using the chat template, with the spans to train on."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, parse them back, and return counts and digests of the turns and the training text."""
    return audit_conversations(format_conversations(turns))


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``transcript_digests`` for all conversations."""
    return transcript_digests(read_table(spark, data_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for vectors whose id is divisible by 20, with components quantized to 1/64."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(
        vectors.where("vec_id % 20 = 0"), vectors, k=20, whole_numbers=True
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of the base-rule spans, and all detected spans.

    Each input row, including duplicates, yields one output row. Null and empty texts have no spans, and extra columns
    are ignored.
    """
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return docs.select("doc_id", find_secret_spans(docs).alias("found")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the crawl policy rule that applies to it, and the verdict."""
    rule_rows = (
        dict(zip(("verdict", "host", "path"), map(quoted, rule))) for rule in URL_RULES
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, spark.range(0, 1, 1, 1).select(explode_rows(*rule_rows))
    ).drop("url")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 phrases of two to four words per language, ranked by association score."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives for vectors whose id is divisible by 50, with components quantized to 1/256."""
    vectors = quantize_embeddings(embeddings, scale=256)
    return mine_hard_negatives(vectors.where("vec_id % 50 = 0"), vectors)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``training_triplets`` for all embeddings."""
    return training_triplets(read_table(spark, data_dir, "embeddings"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group: the id to keep, the group size and a digest of the shared text."""
    with TemporaryTables(spark) as tables:
        groups = find_duplicate_groups(read_table(spark, data_dir, "documents"), tables)
        return materialize(
            groups.withColumn("text_sha256", F.sha2("text", 256)).drop("text"), spark
        )


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", *named_columns(held_out=IS_HELD_OUT), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
