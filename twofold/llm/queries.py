"""Predefined corpus queries. Each takes a SparkSession and a directory of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    sign,
    size,
    sort_array,
    trim,
    when,
)

from twofold.llm.decontamination import find_contamination
from twofold.llm.extraction import BlockLabeller
from twofold.llm.jaccard import find_near_duplicates
from twofold.llm.language_model import score_documents
from twofold.llm.licenses import LicenseScanner
from twofold.llm.line_rules import LineRules
from twofold.llm.packing import GeneticPacker, split_into_pieces
from twofold.llm.quality import (
    QuadraticDiscriminant,
    compute_text_statistics,
    with_labels,
)
from twofold.llm.substrings import remove_duplicate_spans
from twofold.runtime.storage import checkpoint
from twofold.sources.tables import load_table

QUALITY_THRESHOLD = 0.3


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard >= 0.85 on 4-word shingles) into connected components."""
    components = find_near_duplicates(
        load_table(spark, sf_dir, "documents"), width=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id", "copy_of")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 20-grams, returning each document's removed word count and text digest."""
    deduplicated = remove_duplicate_spans(
        load_table(spark, sf_dir, "documents"), window=20
    )
    text = coalesce("text", lit(""))
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    spaced = col("spaced")
    normalized = when(
        spaced.contains("  "), regexp_replace(spaced, "  +", " ")
    ).otherwise(spaced)
    digest = sha2(trim(normalized), 256).alias("kept_sha256")
    return deduplicated.withColumn("spaced", text).select(
        "doc_id", "n_words", "n_removed", digest
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's 13-gram overlap with the benchmark and summarize matched items."""
    docs, benchmark = (
        load_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes after boilerplate removal."""
    results = LineRules().judge(load_table(spark, sf_dir, "documents"))
    n_lines = size("removed_lines").cast("long")
    return results.withColumn("n_removed_lines", n_lines).drop("removed_lines")


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text with a block labeller trained on a sample of the pages."""
    pages = load_table(spark, sf_dir, "pages")
    texts = BlockLabeller().fit(pages).transform(pages)
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept_blocks")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on 6/7 of the documents."""
    return score_documents(
        load_table(spark, sf_dir, "documents"), held_out=_doc_id_bucket(7) == 2
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences each document names or quotes. The score is its highest containment."""

    def format_labels(labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    scanned = LicenseScanner().scan(load_table(spark, sf_dir, "documents"))
    return scanned.select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        format_labels("places.label").alias("base_labels"),
        format_labels(concat("places.label", "matches.label")).alias("labels"),
        greatest(array_max("matches.containment"), sign(size("places"))).alias("score"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on 80% of the labelled data."""
    statistics = checkpoint(
        compute_text_statistics(load_table(spark, sf_dir, "documents"))
    )
    held_out = _doc_id_bucket(5) == 0
    training = with_labels(
        statistics, load_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scores = QuadraticDiscriminant().fit(training).transform(statistics)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = split_into_pieces(load_table(spark, sf_dir, "documents"))
    return GeneticPacker().place(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def _doc_id_bucket(n_buckets: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_buckets
