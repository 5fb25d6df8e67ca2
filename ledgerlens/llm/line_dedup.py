"""Drop lines that many documents share, such as menus, licences and footers.

Lines are compared by a normalised key.  Only 64-bit hashes of the keys and the lines'
positions are shuffled: keys are counted per document before they meet, and every text
is put together again from the positions that stay, in time that grows with its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.store import stored
from ledgerlens.llm.text import lower_ascii, strip_spaces

MIN_CHARS = 40
MIN_DOCS = 5


def _key(line: Column, min_chars: int) -> Column:
    """Hash of the normalised line; null for a line too short to judge."""
    bare = strip_spaces(line)
    return F.when(F.length(bare) >= min_chars, F.xxhash64(lower_ascii(bare)))


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the positions ``dropped``.

    The lines are bound to a name, as an expression inside a lambda runs for every element.
    Set difference looks positions up by hash and keeps their order.
    """

    def rest(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(stay, lambda at: F.get(lines, at)), "\n")

    return F.get(F.transform(F.array(F.split(text, "\n")), rest), F.lit(0))


def drop_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Remove each line found in ``min_docs`` documents or more, except from the last of them.

    ``docs`` has ``doc_id`` and ``text``; other columns may have any name.  Returns
    ``row`` (the input row as a struct), ``kept_text``, ``n_lines`` and ``n_dropped``.

    * A null or empty text is one empty line; a null text stays null.
    * Lines shorter than ``min_chars`` characters, stripped, always stay.
    * Rows of one id count as one document, and each keeps or loses lines by its own text.
    * A row with a null id keeps all lines and is not counted.
    * An empty table gives no rows.
    """
    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    keys = F.transform(F.split("text", "\n"), lambda x: _key(x, min_chars))
    # Texts that share an id are told apart by their hash.
    hashed = known.select("doc_id", F.xxhash64("text").alias("text_hash"), keys.alias("keys"))
    lines = stored(hashed.select("doc_id", "text_hash", F.posexplode("keys").alias("at", "line")).where("line is not null"))
    common = (
        lines.groupBy("line")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        .where(F.col("n_docs") >= min_docs)
    )
    drops = (
        lines.join(common, "line")
        .where(F.col("doc_id") < F.col("last_doc"))
        .groupBy(F.col("doc_id").alias("drop_id"), F.col("text_hash").alias("drop_hash"))
        .agg(F.collect_set("at").alias("drop"))
    )
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), "text")
    return (
        whole.join(drops, (F.col("id") == F.col("drop_id")) & (F.xxhash64("text") == F.col("drop_hash")), "left")
        .select(
            "row",
            "text",
            F.coalesce(F.size(F.split("text", "\n")), F.lit(1)).cast("long").alias("n_lines"),
            F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
            F.when(F.col("drop").isNotNull(), _without(F.col("text"), F.col("drop"))).alias("kept"),
        )
        .select("row", F.coalesce("kept", "text").alias("kept_text"), "n_lines", "n_dropped")
    )
