"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the session, the remaining documents, and the source directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last are filters that
preserve the schema and row values. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks.llm.decontamination import drop_contaminated
from feedworks.llm.language import drop_unidentified, learn_dictionaries
from feedworks.llm.lexicon_learning import learn_lexicon
from feedworks.llm.near_duplicates import drop_near_duplicates
from feedworks.llm.queries import held_out, packing_plan
from feedworks.llm.rows import repartition_small_input
from feedworks.llm.toxicity import drop_toxic
from feedworks.sources.scratch import scratch_scope
from feedworks.sources.tables import fingerprint, read_table
from feedworks.sources.warehouse import Warehouse

_JOB = "corpus_pipeline"
_INPUTS = ("documents", "labels", "benchmark")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous between two languages."""
    train_docs = read_table(spark, sf_dir, "documents").filter(~held_out())
    return drop_unidentified(docs, learn_dictionaries(train_docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels. Null texts are kept."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return drop_toxic(
        docs, learn_lexicon(read_table(spark, sf_dir, "documents"), labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2048-token sequence. Null text is treated as empty."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet for the next stage to read.

    Outputs are stored as ``after_<stage>`` tables in the warehouse, which defaults to a new one in
    the shared checkpoint directory. Given the same warehouse, an interrupted run resumes after its
    last completed stage, or restarts if an input table has changed.
    """
    store = Warehouse(spark, warehouse)
    fingerprints = {name: fingerprint(spark, sf_dir, name) for name in _INPUTS}
    progress = store.progress(_JOB)
    completed_stages = (
        progress["stages"] if progress.get("inputs") == fingerprints else []
    )
    docs = repartition_small_input(read_table(spark, sf_dir, "documents"))
    visited_stages = []
    for name, stage in STAGES:
        visited_stages.append(name)
        if visited_stages != completed_stages[: len(visited_stages)]:
            with scratch_scope(spark), store.transaction(_JOB) as tx:
                tx.replace(f"after_{name}", stage(spark, docs, sf_dir))
                tx.progress = {"inputs": fingerprints, "stages": visited_stages}
        docs = store.read(f"after_{name}")
    return docs
