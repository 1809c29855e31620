"""Jobs over a folder of Parquet tables, each applying one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    exact_copies, fill_in_middle, mixing, near_vectors, packing, page_text, personal_data, perspectives, repeats, simhash, toxicity,
)
from tillroll.llm.url_rules import UrlRule, judge_urls
from tillroll.sources.tables import read_table

# Which sites a crawl keeps, by host and path.
SITE_RULES = [
    UrlRule("allow", "com/"), UrlRule("block", "example.com/en/"), UrlRule("allow", "www.example.com/en/"),
    UrlRule("block", "net/es/"), UrlRule("block", "net/fr/"),
]
# Words that tell of unwanted sites where no site rule decides.
UNWANTED_SITES = [UrlRule("block", f"^{word}^") for word in ("spam", "pills", "casino", "porn", "viagra", "warez")]


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_copies.mark_copies(docs).drop("text")


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    mixed = mixing.mix(docs, size_col="words")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that appear earlier."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def render_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from each participant's side."""
    return perspectives.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def find_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = toxicity.score_texts(docs.select("doc_id", "text"), toxicity.lexicon_for(docs, labels))
    return scored.select("doc_id", toxicity.is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails, addresses, card and phone numbers in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = page_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages a crawl keeps, by their addresses alone."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + UNWANTED_SITES).drop("url")


def rearrange_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document arranged around a middle to fill in, with proof that its text can be restored."""
    found = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = fill_in_middle.restore_text(F.col("output"), F.col("form"))
    digests = [F.sha2(c.cast("binary"), 256).alias(n) for n, c in (("output_sha256", F.col("output")), ("restored_sha256", restored))]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
