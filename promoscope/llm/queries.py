"""Jobs over the text tables of a folder, each a function of (spark, data_dir).

They apply the operators with production settings to whole tables and return one digest
row per document, page, vector or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.llm import (chat_format, collocations, decontamination, language_id, main_text, metric_tree, ngram_join, quality,
                            repeated_passages, sharding, source_mix, token_alignment, url_filter)
from promoscope.session import stored
from promoscope.sources.tables import read_table

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding by integer inner product."""
    rows = metric_tree.usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    vectors = stored(rows.select("vec_id", metric_tree.scale_to_integers("vector").alias("vector")), "vectors")
    return metric_tree.search_index(metric_tree.build_index(vectors), vectors.where("vec_id % 100 = 0"), 10)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives the sources their target sizes."""
    mix = source_mix.copies(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, limit=2.0)
    return mix.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with its cosine and share of words found."""
    marked = decontamination.mark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL and the rule behind it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that share most of their four-word shingles with each document."""
    return ngram_join.jaccard_groups(read_table(spark, data_dir, "documents"), length=4, num=85, den=100)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    texts = main_text.extract_main_text(pages, main_text.fit_region_model(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes that keep equal texts together."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = sharding.assign_shards(docs, 16).select(
        "doc_id", "size", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard")
    return sharding.with_slots(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is kept from training."""
    docs, remainder = read_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    labels = read_table(spark, data_dir, "labels").where(remainder != 0)
    scored = quality.score_quality(docs.select("doc_id", "text"), quality.fit_quality_model(docs, labels))
    return scored.select("doc_id", (remainder == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the labels is kept from training."""
    docs, remainder = read_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = language_id.fit_language_model(docs.where(remainder != 2))
    return language_id.predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder == 2).alias("held_out"), "lang_pred", "score")


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand most telling phrases of each language."""
    return collocations.mine_phrases(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers overlap in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokenizers(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                            os.path.join(folder, "piece_bpe_32k.model"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in earlier documents, and a digest of the rest."""
    kept = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
