"""Recurring lines across documents, found as log templates.

Lines form a tree of fixed depth: first their number of tokens, then their
leading tokens; tokens with a digit count as one variable field from the start.
In a leaf, a template is a line with some tokens left open, a quarter of them
at most, and lines that agree in all others share it: "Page 3 of Smith" and
"Page 9 of Jones" both fit "Page <*> of <*>".  Each line fits several templates,
one for each choice of open tokens, so further lines never part two that share
one.  A line is dropped where a line of an earlier document shares a template
with it.  Lines of few tokens, such as "All rights reserved." or a paragraph in a
script without spaces, have no fields and recur only word for word; empty lines
always stay.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.session import run_dir

#: Tokens that lead to a leaf, after the token count.  A line without more of them has no fields.
LEADING = 3
#: One token in so many may be left open.
OPEN_SHARE = 4
FIELD = "<*>"
#: Elements that a running hash is made of at a time.
RUN = 128
#: A wording with more than this share of all lines is joined apart.  There are fewer than 1 / HOT of them.
HOT = 0.001
DOC = ["doc_id", "text_hash"]
LEAF = ["tokens", "leaf"]


def tidy(line: Column) -> Column:
    """Single spaces between tokens."""
    odd = line.contains("  ") | line.startswith(" ") | line.endswith(" ") | line.rlike(r"[\t\x0B\f\r]")
    return F.when(odd, F.trim(F.regexp_replace(line, r"[ \t\x0B\f\r]+", " "))).otherwise(line)


def with_fields(line: Column) -> Column:
    """``FIELD`` for each token with a digit, in a tidy line that is long enough to have fields."""
    digits = line.rlike("[0-9]") & (F.substring_index(line, " ", LEADING) != line)
    return F.when(digits, F.regexp_replace(line, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", FIELD)).otherwise(line)


def lines(docs: DataFrame) -> DataFrame:
    """One row a line that isn't empty, with its place in the tree."""
    # Tidied inside the generator, each line is matched once and not again for every column made of it.
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       F.posexplode(F.transform(F.transform(F.split("text", "\n", -1), tidy), with_fields)).alias("place", "line")
                       ).where("line <> ''")
    return rows.withColumns({
        "tokens": F.size(F.split("line", " ")), "leaf": F.xxhash64(F.substring_index("line", " ", LEADING)), "wording": F.xxhash64("line")})


def _xor(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y))


def _running_xor(hashes: Column) -> Column:
    """The combined hash of the first element, of the first two, and so on.

    Appending copies an array, so runs of bounded length are combined on their
    own first and then shifted by what comes before them.
    """
    def running(items: Column) -> Column:
        return F.aggregate(items, F.array().cast("array<long>"), lambda done, x: F.concat(
            done, F.array(x.bitwiseXOR(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(RUN))
    runs = F.transform(starts, lambda at: running(F.slice(hashes, at, RUN)))
    # Each run is paired with the total of all before it.
    return F.aggregate(runs, F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<array<long>>").alias("runs")),
                       lambda done, run: F.struct(
                           done.total.bitwiseXOR(F.coalesce(F.try_element_at(run, F.lit(-1)), F.lit(0))).alias("total"),
                           F.concat(done.runs, F.array(F.transform(run, lambda x: x.bitwiseXOR(done.total)))).alias("runs")),
                       lambda done: F.flatten(done.runs))


def _varied_places(wordings: DataFrame) -> DataFrame:
    """(tokens, leaf, varied): the places with several tokens in a leaf, those with the most first."""
    tokens = wordings.where(F.col("tokens") >= 3 * OPEN_SHARE).select(*LEAF, F.posexplode("hashes").alias("at", "hash"))
    counts = tokens.distinct().groupBy(*LEAF, "at").agg(F.count("*").alias("n")).where("n > 1")
    ranked = counts.groupBy(*LEAF).agg(F.sort_array(F.collect_list(F.struct(-F.col("n"), "at"))).alias("varied"))
    return ranked.withColumn("varied", F.col("varied.at"))


def templates(wordings: DataFrame) -> DataFrame:
    """(tokens, leaf, wording, first, template): a row for each template that a wording fits.

    A line's tokens behind the leading ones are cut into stretches, and any two
    stretches may be open; a stretch is an eighth of the line, or one token in a
    shorter line.  For fields that are scattered more widely, the most varied places of
    the leaf are open, three of them and more.  A template is the combined hash
    of the tokens that are not open, each hashed with its place.
    """
    hashed = wordings.withColumn("hashes", F.transform(F.split("line", " "), lambda token, at: F.xxhash64(token, at))).drop("line")
    limit = F.floor(F.col("tokens") / OPEN_SHARE).cast("int")
    size = F.greatest(F.lit(1), F.floor(limit / 2).cast("int"))
    stretches = F.transform(F.sequence(F.lit(LEADING + 1), F.col("tokens"), size), lambda at: _xor(F.slice("hashes", at, size)))
    rows = hashed.join(_varied_places(hashed), LEAF, "left").select(
        *LEAF, "wording", "first", "hashes", limit.alias("limit"), stretches.alias("stretches"), _xor(F.col("hashes")).alias("whole"),
        F.coalesce("varied", F.array().cast("array<int>")).alias("varied"))
    one = F.transform("stretches", lambda a: F.col("whole").bitwiseXOR(a))
    two = F.flatten(F.transform("stretches", lambda a, at: F.transform(
        F.slice("stretches", at + 2, F.size("stretches")), lambda b: F.col("whole").bitwiseXOR(a).bitwiseXOR(b))))
    opened = F.transform(F.slice("varied", 1, F.col("limit")), lambda at: F.get("hashes", at))
    more = F.transform(_running_xor(opened), lambda x: x.bitwiseXOR(F.col("whole")))
    fits = F.when(F.col("limit") < 2, one).otherwise(F.concat(two, F.slice(more, 3, F.size("hashes"))))
    return rows.select(*LEAF, "wording", "first", F.explode(fits).alias("template"))


def related(texts: DataFrame, known: DataFrame) -> DataFrame:
    """(tokens, leaf, wording, earlier): the first document with a line that shares a template.

    ``texts`` are lines with their text, ``known`` the same lines without it.
    Only wordings that share one with a line of an earlier document are listed.
    """
    spark = texts.sparkSession
    varied = known.groupBy(*LEAF).agg(F.min("wording").alias("a"), F.max("wording").alias("b")).where("a <> b")
    wordings = (texts.join(varied.select(*LEAF), LEAF, "left_semi").groupBy(*LEAF, "wording")
                .agg(F.first("line").alias("line"), F.min(F.struct(*DOC)).alias("first")))
    path = run_dir(spark, "line-wordings")
    wordings.write.parquet(path)
    fits = templates(spark.read.parquet(path))
    shared = (fits.groupBy("tokens", "template").agg(F.min("first").alias("earlier"), F.max("first").alias("last"))
              .where(~F.col("earlier").eqNullSafe(F.col("last"))).drop("last"))
    return (fits.join(shared, ["tokens", "template"]).where(~F.col("first").eqNullSafe(F.col("earlier")))
            .groupBy(*LEAF, "wording").agg(F.min("earlier").alias("earlier")))


def recurring(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, dropped): the places of the lines that go, for each document that has any."""
    spark = docs.sparkSession
    path = run_dir(spark, "line-places")
    lines(docs).drop("line").write.parquet(path)
    known = spark.read.parquet(path)
    worded = known.groupBy(*LEAF, "wording").agg(F.min(F.struct(*DOC)).alias("first"), F.max(F.struct(*DOC)).alias("last"),
                                                 F.count("*").alias("n"))
    path = run_dir(spark, "recurring-wordings")
    (worded.join(related(lines(docs), known), [*LEAF, "wording"], "left")
     .withColumn("first", F.coalesce("earlier", "first")).where(~F.col("first").eqNullSafe(F.col("last")))
     .select(*LEAF, "wording", "first", "n").write.parquet(path))
    first, key = spark.read.parquet(path), [*LEAF, "wording"]
    # The places of a very common line would all meet in one task; these few lines go to the places instead.
    common = F.col("n") > F.lit(HOT * known.count())
    hot = F.broadcast(first.where(common).drop("n"))
    gone = (known.join(hot, key).unionByName(known.join(hot.drop("first"), key, "left_anti").join(first.where(~common).drop("n"), key))
            .where(~F.struct(*DOC).eqNullSafe(F.col("first"))))
    return gone.groupBy(*DOC).agg(F.collect_set("place").alias("dropped"))


def drop_recurring(docs: DataFrame) -> DataFrame:
    """All documents and columns, ``text`` without its recurring lines.

    A document left without lines stays with an empty text; NULL and empty
    texts stay as they are.  Rows with equal id and text count as one document.
    ``n_chars``, if there, follows the text.
    """
    # The given columns travel as one, so none of their names can clash.
    given, gone = docs.select(F.struct("*").alias("given")), recurring(docs.select("doc_id", "text"))
    doc = F.col("given")
    joined = given.join(gone, doc["doc_id"].eqNullSafe(F.col("doc_id")) & (F.xxhash64(doc["text"]) == F.col("text_hash")), "left")
    kept = F.array_join(F.filter(F.split(doc["text"], "\n", -1), lambda _, at: ~F.array_contains("dropped", at)), "\n")
    text = F.when(F.col("dropped").isNull(), doc["text"]).otherwise(kept)
    out = joined.select("given", text.alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return out.select(*[changed.get(c, doc[c]).alias(c) for c in docs.columns])


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_recurring(docs.withColumn("_lines", F.size(F.split("text", "\n", -1)))).select(
        "doc_id", "text", F.coalesce("_lines", F.lit(0)).cast("long").alias("n_lines"))
