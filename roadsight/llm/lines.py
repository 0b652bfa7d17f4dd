"""Line deduplication over a whole corpus by a deletion-neighbourhood join.

A line goes if an earlier line (smaller doc_id, then smaller line number) has
the same words, or differs from it by one word inserted, deleted or replaced.

Lines within that bound have a variant in common: what is left of each when one
word is deleted.  Variants are emitted as hashed keys and equal keys meet.  Only
the earliest line behind a key is passed on to the others, so a line with
thousands of look-alikes costs one row per look-alike, never one per pair.

One edit leaves the first or the last part of a line unchanged.  Lines that
share neither with any other line have no partner, and emit no variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsight.llm.tables import count_words, documents, free_name, let, small_or_shuffled, spaced_words, stored

#: From so many words on, lines count as duplicates if they differ in one word; in shorter ones, one word is too large a part.
NEAR_WORDS = 8


def _anchors(line: Column, n_words: Column, near_words: int) -> Column:
    """Hashes of the first and the last part of a line, a quarter to half of its words each.

    The length of the parts follows the power of two below the number of words;
    a line of exactly that many words also gets those of the next shorter
    lines, which it reaches by a deletion.
    """
    def pair(power: Column) -> Column:
        size = F.pow(F.lit(2), power - 1).cast("int")
        return F.array(F.xxhash64(power, F.lit("first"), _cut(line, size)), F.xxhash64(power, F.lit("last"), _cut(line, -size)))

    power = F.length(F.bin(n_words)) - 1
    exact = F.pow(F.lit(2), power) == n_words
    return (F.when(n_words < near_words, F.array().cast("array<bigint>"))
            .when(exact, F.concat(pair(power), pair(power - 1))).otherwise(pair(power)))


def _cut(line: Column, size: Column) -> Column:
    """The first ``size`` words of a spaced line, or the last ones if negative."""
    return F.call_function("substring_index", line, F.lit(" "), size)


def first_places(docs: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """Each distinct line once, with the place where it first occurs.

    Lines without words (blank ones, rulers) are never duplicates: each is its own.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    keyed = lines.select("doc_id", "line_no", let(spaced_words(F.col("line")), lambda line: let(count_words(line), lambda n: F.struct(
        F.when(n == 0, F.col("doc_id")).otherwise(F.xxhash64(line)).alias("key"),
        F.when(n == 0, F.col("line_no")).otherwise(F.xxhash64(F.lit("second"), line)).alias("check"),
        n.alias("n_words"), _anchors(line, n, near_words).alias("anchors")))).alias("line"))
    return keyed.groupBy("line.key", "line.check", "line.n_words").agg(
        F.min(F.struct("doc_id", "line_no")).alias("place"), F.first("line.anchors").alias("anchors"))


def _near_candidates(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Place and words of the lines that share their first or last part with another line."""
    anchors = firsts.select("place", F.explode("anchors").alias("anchor"))
    shared = stored(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared_parts")
    places = anchors.join(small_or_shuffled(shared), "anchor", "left_semi").select("place").distinct()
    chosen = stored(places.groupBy("place.doc_id").agg(F.collect_list("place.line_no").alias("line_nos")), "lines_to_compare")
    found = docs.join(small_or_shuffled(chosen), "doc_id").select(
        "doc_id", let(F.split("text", "\n"), lambda lines: F.transform("line_nos", lambda i: F.struct(
            i.alias("line_no"), spaced_words(F.get(lines, i)).alias("line")))).alias("lines"))
    return found.select("doc_id", F.explode("lines").alias("line")).select(
        F.struct("doc_id", "line.line_no").alias("place"), "line.line").where(F.col("line") != "")


def _variants(lines: DataFrame) -> DataFrame:
    """Hashed keys of every line less one word, and of the whole line (``gap`` -1).

    A key combines the hashes of all words with their positions. Hashes of the
    words before a gap, and of those behind it moved up by one, come from running
    totals, so a line costs one row per word.
    """
    words = lines.select("place", F.posexplode(F.split("line", " ")).alias("gap", "word")).select(
        "place", "gap", F.xxhash64("word", "gap").alias("here"), F.xxhash64("word", F.col("gap") - 1).alias("moved"))
    line = Window.partitionBy("place").orderBy("gap")
    whole = Window.partitionBy("place")
    before = F.coalesce(F.bit_xor("here").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    behind = F.bit_xor("moved").over(whole).bitwiseXOR(F.bit_xor("moved").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    return words.select("place", "gap", before.bitwiseXOR(behind).alias("key")).union(
        words.groupBy("place").agg(F.lit(-1).alias("gap"), F.bit_xor("here").alias("key")))


def _within_one_edit(a: Column, b: Column) -> Column:
    """Whether two word lists differ by at most one word inserted, deleted or replaced.

    True if their common beginning and common end cover all words but one.
    """
    def common(x: Column, y: Column) -> Column:
        first_odd = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(first_odd == 0, F.size(x)).otherwise(first_odd - 1)

    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def near_copies(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Places of the distinct lines that an earlier line resembles within one word."""
    lines = stored(_near_candidates(docs, firsts), "near_lines")
    variants = stored(_variants(lines), "line_variants")
    met = stored(variants.groupBy("key").agg(F.count("*").alias("n"), F.min(F.when(F.col("gap") < 0, F.col("place"))).alias("whole"),
                                             F.min(F.when(F.col("gap") >= 0, F.col("place"))).alias("cut"))
                 .where("n > 1"), "shared_variants")
    rows = stored(variants.join(small_or_shuffled(met.select("key")), "key", "left_semi"), "meeting_variants")
    # Replaced: the same word position is missing in both. Deleted or inserted: one line is the other's variant.
    replaced = rows.where("gap >= 0").groupBy("key", "gap").agg(F.min("place").alias("earlier"), F.count("*").alias("n")).where("n > 1")
    pairs = rows.join(replaced.drop("n"), ["key", "gap"]).select("place", "earlier").union(
        rows.join(met, "key").select("place", F.when(F.col("gap") < 0, F.col("cut")).otherwise(F.col("whole")))
    ).where("earlier < place").distinct()
    text = lines.select("place", F.split("line", " ").alias("words"))
    checked = pairs.join(text, "place").join(text.toDF("earlier", "earlier_words"), "earlier")
    return checked.where(_within_one_edit(F.col("words"), F.col("earlier_words"))).select("place").distinct()


def deduplicate_lines(docs: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """Remove the lines of ``text`` that repeat an earlier line of the corpus.

    Returns the input's rows and columns with ``text`` shortened, and two more
    columns: ``n_lines`` and ``n_removed``. ``n_chars`` follows the new text if
    the input has it.

    Words are compared without ASCII punctuation and case. Lines of fewer than
    ``near_words`` words go only if all words agree; lines without words stay.
    A document whose every line is a repeat keeps its row, with an empty text.
    A null text stays null, with 0 lines. Rows that share a doc_id count as one
    document: what stays in one stays in all. An empty table stays empty.
    """
    plain = docs.select("doc_id", "text").where("text is not null")
    firsts = stored(first_places(plain, near_words), "first_lines")
    copies = stored(near_copies(plain, firsts), "near_copies")
    kept = firsts.select("place").join(small_or_shuffled(copies), "place", "left_anti").groupBy("place.doc_id").agg(
        F.sort_array(F.collect_list("place.line_no")).alias("kept"))
    key, places, lines, removed = (free_name(docs, c) for c in ("kept_doc_id", "kept_lines", "n_lines", "n_removed"))
    joined = docs.join(stored(kept.toDF(key, places), "kept_lines"), docs["doc_id"] == F.col(key), "left")
    split = F.split(docs["text"], "\n")
    text = let(split, lambda all_lines: F.array_join(F.transform(
        F.coalesce(F.col(places), F.array().cast("array<int>")), lambda i: F.coalesce(F.get(all_lines, i), F.lit(""))), "\n"))
    shorter = joined.withColumns({
        lines: F.when(docs["text"].isNull(), 0).otherwise(F.size(split)),
        removed: F.when(docs["text"].isNull(), 0).otherwise(F.size(split) - F.coalesce(F.size(places), F.lit(0))),
        "text": F.when(docs["text"].isNotNull(), text)})
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.select(*docs.columns, lines, removed)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` without the lines that repeat an earlier one."""
    return deduplicate_lines(documents(spark, tables_dir))
