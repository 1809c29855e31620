"""Texts cut at line ends into prefix, middle and suffix, rearranged for infilling models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A unit is what a text may be cut between; units must cover a text without gaps.
LINES = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _draws(seed: int, key: Column) -> list[Column]:
    """Four repeatable 32-bit random numbers of a row."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = LINES, percent: int = 100,
    suffix_first_percent: int = 50, seed: int = 7,
) -> DataFrame:
    """Rearrange every text around a middle drawn from its units.

    Returns ``<id_col>, n, form, output, prefix_chars, middle_chars``: the units of the text, how
    ``output`` is arranged (``psm``: prefix, suffix, middle; ``spm``: suffix first; ``plain``: the
    text as it is) and the lengths of two parts, null for plain texts.  ``percent`` of the texts are
    rearranged, ``suffix_first_percent`` of these suffix first.  The draws depend on seed and
    identifier only, so repeated rows get equal results.

    Plain are also null texts (read as empty), empty ones and those that contain a marker, as
    they could not be restored.  One match per text cuts all parts; its counted groups
    never backtrack, so the cost grows with the length of the text.
    """
    first, second, rate, order = _draws(seed, F.col(id_col))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), first.alias("a"), second.alias("b"), rate.alias("rate"), order.alias("order"))
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(unit)).cast("long"))
    rows = rows.withColumns({"a": F.col("a") % (F.col("n") + 1), "b": F.col("b") % (F.col("n") + 1)})
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (F.col("rate") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("order") % 100 < suffix_first_percent, "spm").otherwise("psm")
    start, length = F.least("a", "b").cast("string"), F.abs(F.col("a") - F.col("b")).cast("string")
    units = [F.concat(F.lit(f"((?:{unit}){{"), count, F.lit("}+)")) for count in (start, length)]
    rows = rows.withColumns({"form": form, "parts": F.concat(F.lit(r"\A"), *units, F.lit(r"((?s:.*+))\z"))})
    psm, spm = f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"
    arranged = F.regexp_replace("text", F.col("parts"), F.when(F.col("form") == "psm", psm).otherwise(spm))
    rows = rows.withColumn("output", F.when(F.col("form") == "plain", F.col("text")).otherwise(arranged))
    before, after = F.instr("output", PREFIX) + len(PREFIX), F.instr("output", MIDDLE) + len(MIDDLE)
    end = F.when(F.col("form") == "psm", F.instr("output", SUFFIX)).otherwise(F.instr("output", MIDDLE))
    cut = F.col("form") != "plain"
    return rows.select(
        F.col("id").alias(id_col), "n", "form", "output", F.when(cut, end - before).cast("long").alias("prefix_chars"),
        F.when(cut, F.length("output") - after + 1).cast("long").alias("middle_chars"),
    )


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` arranged as ``output``."""
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\z", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
