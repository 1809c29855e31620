"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import exact_copies, mixing, packing, simhash, toxicity
from tillroll.llm.staging import short_lived_tables, store
from tillroll.sources.tables import read_table


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with every column but ``used`` in one, so that no stage takes them for its own results."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(None).alias("__none"), *others).alias("__others"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, without what a stage added."""
    aside = rows.schema["__others"].dataType.names
    return rows.select(*(F.col("__others").getField(c).alias(c) if c in aside else F.col(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents not predicted toxic, by what the labels of this folder teach."""
    lexicon = toxicity.lexicon_for(docs, read_table(spark, data_dir, "labels"))
    return _restored(toxicity.score_texts(_set_aside(docs, "text"), lexicon).where("predicted = 0"), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of equal texts."""
    return _restored(exact_copies.mark_copies(_set_aside(docs, "doc_id", "text")).where("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies.  Rows that share an identifier stay together."""
    found = simhash.near_duplicates(docs)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__first")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("__first")), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as its source's weight asks for."""
    mixed = mixing.mix(_set_aside(docs, "doc_id", "text", "source")).where("repeats > 0")
    return _restored(mixed.withColumn("__turn", F.explode(F.sequence(F.lit(1), "repeats"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece and its place in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``data_dir``; each reads what the one before stored.

    Once a stage is stored, the tables it was made from are removed; those of the last stage remain."""
    docs = read_table(spark, data_dir, "documents")
    with short_lived_tables(spark) as drop_older:
        for name, stage in STAGES:
            docs = store(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
            drop_older()
    return docs
