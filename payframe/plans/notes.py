"""Staff notes: text edits, and an index of their words to search them by.

Each edit reads the original body except the suffix, which is added to the body
without '!'.  All four are built-in Spark expressions in one projection; no shuffle.

The index has a row per word and note, sorted by word, so a search reads only the few
row groups that hold its words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payframe.functions.text import (
    DEFAULT_SUFFIX,
    append_text,
    lower_text,
    replace_literal,
    reverse_text,
)
from payframe.session import scratch_path
from payframe.sources.tables import read_table, write_table

#: A word is a longest run of letters, marks and numbers.
WORD = r"[\p{L}\p{M}\p{N}]+"
SEARCH_WORDS = ("bonus", "премия")
#: How fast repeats of a word stop to count, and how much long notes are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

EDIT_COLUMNS = ["note_id", "reversed", "lowered", "no_bang", "with_suffix"]


def text_edit_columns(body: Column, suffix: str = DEFAULT_SUFFIX) -> list[Column]:
    no_bang = replace_literal(body, "!", "")
    return [
        reverse_text(body).alias("reversed"),
        lower_text(body).alias("lowered"),
        no_bang.alias("no_bang"),
        append_text(no_bang, suffix).alias("with_suffix"),
    ]


def edit_notes(notes: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    return notes.select("note_id", *text_edit_columns(F.col("body"), suffix))


def text_edits_report(spark: SparkSession, data_dir: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    return edit_notes(read_table(spark, data_dir, "staff_notes"), suffix)


def index_notes(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the word index of all notes to ``output``, replacing what it held.

    ``words`` has note_id, emp_id, written_at, word (in lower case), n_times and n_words of
    the note; ``notes`` has one row with the number of notes with words and their mean length.
    """
    notes = read_table(spark, data_dir, "staff_notes")
    found = notes.select("note_id", "emp_id", "written_at", F.regexp_extract_all(F.lower("body"), F.lit(WORD), F.lit(0)).alias("found"))
    keys = ["word", "note_id", "emp_id", "written_at", "n_words"]
    listed = found.select("note_id", "emp_id", "written_at", F.size("found").alias("n_words"), F.explode("found").alias("word"))
    words = listed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_times"))
    write_table(words.repartitionByRange("word", "note_id").sortWithinPartitions("word", "note_id"), f"{output}/words")
    lengths = found.where(F.size("found") > 0).agg(F.count(F.lit(1)).alias("n_notes"), F.avg(F.size("found")).alias("mean_words"))
    write_table(lengths, f"{output}/notes")


def search_notes(spark: SparkSession, index: str, words: Sequence[str]) -> DataFrame:
    """Notes of an index that hold at least one of ``words``, with their BM25 score."""
    postings = spark.read.parquet(f"{index}/words").where(F.col("word").isin([F.lower(F.lit(w)) for w in set(words)]))
    # One row per search word, and one for the whole index.
    spread = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n_holding"))
    known = F.broadcast(spread.crossJoin(spark.read.parquet(f"{index}/notes")))
    rarity = F.log1p((F.col("n_notes") - F.col("n_holding") + 0.5) / (F.col("n_holding") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_words") / F.col("mean_words")
    score = rarity * F.col("n_times") * (SATURATION + 1) / (F.col("n_times") + SATURATION * length)
    scored = postings.join(known, "word").groupBy("note_id", "emp_id", "written_at").agg(
        F.array_sort(F.collect_list(score)).alias("scores")
    )
    # Added up in a fixed order, equal notes have equal scores.
    total = F.aggregate("scores", F.lit(0.0), lambda total, one: total + one)
    return scored.select("note_id", "emp_id", "written_at", total.alias("score"))


def note_search(
    spark: SparkSession, data_dir: str, words: Sequence[str] = SEARCH_WORDS, index: str | None = None
) -> DataFrame:
    """Index the notes and find those about bonuses, in English or Russian."""
    index = index or scratch_path(spark, "note-index")
    index_notes(spark, data_dir, index)
    return search_notes(spark, index, words)
