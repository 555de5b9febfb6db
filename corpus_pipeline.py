"""From raw documents to token sequences, in five stages that each keep their result.

Every stage takes the documents that the one before it kept.  Its result is
written as Parquet to the shared folder and read again, so a lost executor
costs one stage at most.  An empty table passes through every stage, and columns
that a stage does not know stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import stored
from starmart.llm.line_quality import kept_documents
from starmart.llm.ngram_join import distinct_documents
from starmart.llm.personal_data import masked
from starmart.llm.sampled_pieces import Vocabulary, segmented, tokenizer_path
from starmart.llm.source_mixing import mixed
from starmart.session import table_path


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.coalesce(F.char_length("text").cast("bigint"), F.col("n_chars")))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the rules, and lines that a source repeats across documents.

    Null and empty texts have too few words and go.  Repeated rows count as one
    document of their source, and share its fate.
    """
    return _measured(kept_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Of repeated rows one stays.  A null text, or one without words, is like no other and stays.
    """
    return distinct_documents(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; null and empty texts stay as they are, repeated rows stay alike."""
    return _measured(masked(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target.

    Rows without a source are a source of their own.  Null and empty texts have
    no words to take and add nothing to a mix.
    """
    return mixed(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every text into sampled pieces; ``text`` is what they decode to.

    A null text has null pieces, an empty one none; rows with equal ids and texts get equal pieces.
    """
    return segmented(docs, Vocabulary.load(tokenizer_path()))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
