"""Jobs that apply the corpus operators to source tables and return a report DataFrame.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import (
    decontamination,
    html_extraction,
    language,
    lexicon_learning,
    near_duplicates,
    neighbours,
    packing,
    sharding,
    tokens,
    toxicity,
    urls,
)
from feedworks.llm.rows import repartition_small_input
from feedworks.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"

# Crawl policy rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def packing_plan(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Return each chunk's sequence and offset, with a checksum in place of its token ids."""
    tokenizer = tokenizer or tokens.tokenizer_file(PACKING_TOKENIZER)
    chunks = packing.chunk_documents(documents, tokenizer, capacity)
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def url_verdicts(pages: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Classify each page using `URL_RULES` and the optional URL blocklist ``listed``."""
    rules = urls.rule_table(pages.sparkSession, URL_RULES)
    return urls.classify_urls(pages.select("page_id", "url"), rules, listed).drop("url")


def benchmark_contamination(
    spark: SparkSession, source: str, window: int = 10
) -> DataFrame:
    """Report each document's word overlap with benchmark passages, and count and hash the matched items."""
    documents = repartition_small_input(read_table(spark, source, "documents"))
    contamination = decontamination.find_contamination(
        documents, read_table(spark, source, "benchmark"), window
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def pack_documents(
    spark: SparkSession, source: str, tokenizer: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Plan training sequences for all documents, splitting only those that exceed ``capacity``."""
    return packing_plan(
        repartition_small_input(read_table(spark, source, "documents")),
        tokenizer,
        capacity,
    )


def near_duplicate_classes(
    spark: SparkSession, source: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    documents = repartition_small_input(read_table(spark, source, "documents"))
    clusters = near_duplicates.cluster_near_duplicates(documents, threshold)
    return clusters.select("doc_id", "class_id", "n_links")


def classify_page_urls(
    spark: SparkSession, source: str, blocklist: str | None = None
) -> DataFrame:
    """Allow or block each page by the crawl rules, falling back to blocklist files (one URL per line)."""
    blocked_urls = spark.read.text(blocklist).toDF("url") if blocklist else None
    return url_verdicts(read_table(spark, source, "pages"), blocked_urls)


def extract_main_text(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and markup."""
    pages = read_table(spark, source, "pages")
    model = html_extraction.train_extractor(html_extraction.label_by_markup(pages))
    text = html_extraction.main_text("html", model).alias("text")
    extracted = repartition_small_input(pages).select("page_id", "url", text)
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def nearest_embeddings(
    spark: SparkSession, source: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``every``."""
    embeddings = read_table(spark, source, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % every == 0), k
    )


def score_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training split."""
    documents = read_table(spark, source, "documents")
    labels = read_table(spark, source, "labels").filter(~held_out())
    score = toxicity.toxicity("text", lexicon_learning.learn_lexicon(documents, labels))
    scored = repartition_small_input(documents).select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with dictionaries learned from the training split."""
    documents = read_table(spark, source, "documents")
    dictionaries = language.learn_dictionaries(documents.filter(~held_out()))
    prediction = language.detect_language(spark, "text", dictionaries)
    return repartition_small_input(documents).select(
        "doc_id",
        held_out().alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
        prediction["rejected"].alias("rejected"),
    )


def shard_documents(
    spark: SparkSession, source: str, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Shuffle the documents deterministically into shards whose row counts differ by at most one."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_metadata = read_table(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = sharding.assign_shards(doc_metadata, shards, ["doc_id"], seed)
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        *doc_metadata.columns, "shard", "slot", grown_shard, "row_number"
    )


def count_tokens(
    spark: SparkSession, source: str, tokenizer: str | None = None, limit: int = 512
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more tokens than the limit."""
    tokenizer = tokenizer or tokens.tokenizer_file(COUNTING_TOKENIZER)
    counts = repartition_small_input(read_table(spark, source, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        tokens.token_count(spark, "text", tokenizer).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
