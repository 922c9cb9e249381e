"""From raw documents to the shards of a training corpus.

Every stage takes the documents that the stage before kept, and its result is
written before the next one reads it, so that lost executors repeat a stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm.decontamination import without_leaks
from campuslens.llm.language_id import has_letter, identify_language, train_language_model
from campuslens.llm.mixing import mix_documents, with_doc_ids
from campuslens.llm.near_copies import near_copy_groups
from campuslens.llm.sharding import shard_documents
from campuslens.llm.storage import landed
from campuslens.sources.tables import read_table

#: Languages that the corpus is for, as the documents name them.
CORPUS_LANGUAGES = ("en",)


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in one of ``CORPUS_LANGUAGES``, whatever language they name themselves.

    If no document names its language, none can be learned, and only texts without any letter go.
    Rows without ``doc_id`` get one, by which the next stages know them.
    """
    docs = with_doc_ids(docs)
    net = train_language_model(docs)
    if not net.languages:
        return docs.filter(has_letter(F.col("text")))
    found = identify_language(docs, net)
    return found.filter(F.col("lang_pred").isin(*CORPUS_LANGUAGES)).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group of near copies."""
    kept = near_copy_groups(docs.select("doc_id", "text")).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix_documents(docs)


def write_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return shard_documents(docs)


STAGES = [
    ("language", keep_languages),
    ("near copies", keep_one_copy),
    ("benchmark", remove_benchmark),
    ("mix", mix_sources),
    ("shards", write_order),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
