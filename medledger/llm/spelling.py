"""Spelling variants: words one letter apart, and the common form that each rare one belongs to.

Every word is closed by a mark and turned through all its rotations, so that
any letter comes last in one of them.  Words that differ only in that letter
share the rotation's front part, and a word that lacks the letter is the front
part as a whole.  Sorted, such rotations lie side by side.  One look at each
group gives every member its neighbours; a group holds one word for each
letter of the alphabet at most, so none grows with the data.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.session import run_dir, shared_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Closes a word; no letter.
MARK = "$"
MIN_LENGTH = 6
MIN_COUNT = 5
#: How many times as common a form must be than the word that belongs to it.
RATIO = 5


def words_of(docs: DataFrame, *keep: str) -> DataFrame:
    """One row for each run of letters in the whole texts, A-Z lower-cased; NULL texts give none."""
    runs = docs.select(*keep, F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase))


def rotations(word: Column) -> Column:
    """(front, whole, found_by) of every rotation, as a whole and without its last letter.

    Of equal letters in a row only the first is marked ``found_by``: taking out
    any of them gives the same shorter word.
    """
    def turned(at: Column) -> Column:
        return F.concat(F.substr(word, at + 1), F.lit(MARK), F.substr(word, F.lit(1), at))

    def skipping(at: Column) -> Column:
        front = F.concat(F.substr(word, at + 1), F.lit(MARK), F.substr(word, F.lit(1), at - 1))
        repeated = (at > 1) & (F.substr(word, at, F.lit(1)) == F.substr(word, at - 1, F.lit(1)))
        return F.struct(front.alias("front"), F.lit(False).alias("whole"), (~repeated).alias("found_by"))

    length = F.char_length(word)
    return F.concat(
        F.transform(F.sequence(F.lit(0), length), lambda at: F.struct(
            turned(at).alias("front"), F.lit(True).alias("whole"), F.lit(True).alias("found_by"))),
        F.transform(F.sequence(F.lit(1), length), skipping))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, best) of every word of (word, n) with another one letter apart.

    ``best`` is the most common neighbour as (minus n, word), of equally common
    ones the first in code-point order.
    """
    turned = words.select("word", "n", F.inline(rotations(F.col("word"))))
    group = Window.partitionBy("front")
    ranked = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    member = F.struct((-F.col("n")).alias("minus_n"), F.col("word").alias("word"))
    seen = turned.select(
        "word", "whole", "found_by", F.count("*").over(group).alias("members"),
        F.count_if("whole").over(group).alias("shorter"), F.count_if(~F.col("whole") & F.col("found_by")).over(group).alias("longer"),
        F.first(member).over(ranked).alias("top"), F.nth_value(member, 2).over(ranked).alias("second")).where("members > 1")
    near = F.when(F.col("whole"), F.col("longer")).otherwise(
        F.col("members") - F.col("shorter") - 1 + F.when(F.col("found_by"), F.col("shorter")).otherwise(0))
    other = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    return seen.groupBy("word").agg(F.sum(near).alias("n_near"), F.min(other).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of (word, form) ends up.

    A form is several times as common as its word, so chains are short and
    never closed; every round halves what is left of them.
    """
    shared_dir(forms.sparkSession)
    now = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = now.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if now.where("moved").isEmpty():
            return now.select("word", "root")
        now = now.select("word", "root")


def variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Every distinct word that is long and common enough: (word, form, root, n, n_near, form_n).

    ``words`` has one row for each occurrence.  Two words are near if one
    inserted, deleted or replaced letter makes them equal.  A word's form is
    its most common near word if that is at least ``ratio`` times as common as
    the word itself; its root is the last form in a row, or the word itself.
    NULL words don't count.
    """
    spark = words.sparkSession
    path = run_dir(spark, "word-counts")
    long_enough = words.where(F.char_length("word") >= min_length)
    long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).write.parquet(path)
    counted = spark.read.parquet(path)
    taken = -F.col("best.minus_n") >= ratio * F.col("n")
    found = counted.join(neighbours(counted), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, F.col("best.word")).alias("form"), F.when(taken, -F.col("best.minus_n")).alias("form_n")).checkpoint()
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
