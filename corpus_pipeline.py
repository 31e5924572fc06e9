"""From raw documents to packed training sequences.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of input tables. All stages
but the last return unmodified rows of `docs`. The first stage drops documents whose text is null or
has no words; see each operator for how it handles null IDs and duplicate rows. Empty input produces
empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from claimscope.llm.decontamination import drop_contaminated
from claimscope.llm.mixing import apply_mix
from claimscope.llm.near_duplicates import drop_near_duplicates
from claimscope.llm.packing import pack_documents
from claimscope.llm.queries import TRAINING_MIX, read_corpus_table
from claimscope.llm.repetition import drop_low_quality
from claimscope.llm.tokenization import Vocabulary
from claimscope.session import build_session
from claimscope.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or symbol-heavy."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates sharing 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of words."""
    return apply_mix(docs, TRAINING_MIX)


def token_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the tokens into sequences."""
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_packing", token_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="an unused path for the packed sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
