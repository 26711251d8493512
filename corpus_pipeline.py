"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the document schema.

Run it with ``spark-submit corpus_pipeline.py TABLES OUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from twofold.llm.decontamination import drop_contaminated
from twofold.llm.jaccard import drop_near_duplicates
from twofold.llm.line_rules import LineRules
from twofold.llm.packing import GeneticPacker, split_into_pieces
from twofold.llm.substrings import deduplicate_substrings
from twofold.runtime.session import start_session
from twofold.runtime.storage import ScratchSpace, new_shared_path
from twofold.sources.tables import load_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate and drop short, repetitive or boilerplate-heavy documents."""
    return LineRules().apply(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen spans of 20 or more words and drop documents left empty."""
    return deduplicate_substrings(docs, window=20)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token IDs, their checksum, and its position in a 2,048-token sequence."""
    return (
        GeneticPacker()
        .place(split_into_pieces(docs))
        .withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("jaccard_join", jaccard_join),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    The final output is written to ``out``, which must not exist yet and defaults to a new shared
    directory. Intermediate outputs are deleted when the run ends.
    """
    docs = load_table(spark, sf_dir, "documents")
    out = out or new_shared_path(spark, "corpus")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(out)
    return spark.read.parquet(out)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(start_session(), options.tables, options.out)
