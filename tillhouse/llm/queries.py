"""Queries that run the operators over full tables with production settings.

Each query takes a Spark session and a directory of `<table>.parquet` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, lower, lpad, sha2, size

from tillhouse.llm import (
    decontamination,
    language_model,
    quality,
    recipe,
    simhash,
    token_counts,
    toxicity,
    urls,
)
from tillhouse.llm.corpus import is_held_out, read_table
from tillhouse.llm.tokenizer import Vocabulary


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, and read back each document's position and checksum."""
    return recipe.write_token_files(
        read_table(spark, data_dir, "documents")
    ).checksums()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return (
        recipe.plan_mix(read_table(spark, data_dir, "documents"))
        .decisions()
        .drop("budget")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its URL template's junk rate."""
    pages = read_table(spark, data_dir, "pages")
    return urls.classify_urls(pages, urls.is_junk_page(col("html")), recipe.URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and count its toxic passages, holding out 20% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(one_in=5)
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        size("passages").alias("n_passages"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and checksum of the matched items."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out 10%."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(one_in=10)
    model = language_model.train_language_model(docs.filter(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and by section (lead, body and closing line)."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"),
        token_counts.split_prose_sections(col("text")),
        Vocabulary.load(recipe.TOKENIZER_FILE),
        rule="largest",
    )
    section_columns = {
        f"{name}_tokens": col("sections")[index]["tokens"].cast("bigint")
        for index, name in enumerate(("lead", "body", "closing"))
    }
    return counts.withColumns(section_columns).drop("sections")
