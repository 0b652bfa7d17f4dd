"""Find documents that quote benchmark items, also with other numbers, units or names.

Texts become templates: numbers, units of measurement and capitalised words are
replaced by typed placeholders.  Windows of template words are hashed and joined
with those of the benchmark, so a question re-asked with other figures still
matches.  Matches of one copy lie at about one distance from the item's own word
positions; a few words more or less in between do not split it.

Whether a capitalised word at the start of a sentence is a name shows in the
corpus: a name hardly occurs in lower case.  Other words there must be equal.  A
copy counts if it covers enough of the item, and either does so word for word or
fills most slots consistently: where the item repeats a value, so does the copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.tables import documents, let, small_or_shuffled, stored

WINDOW_WORDS = 8
#: Least share of an item's windows that one copy has to contain.
COVERAGE = 0.5
#: Words that may be added or left out within one copy, at least.
BAND = 8
#: Least share of slots that a copy with other values fills consistently.
CONSISTENT = 0.5
#: Largest share of a name's occurrences that are in lower case.
LOWER_CASE = 0.05

UNITS = "mm|cm|km|mg|kg|ml|lb|oz|ft|mph|kmh|m|g|l|miles?|met(?:er|re)s?|hours?|minutes?|seconds?|days?|weeks?|years?|dollars?|euros?|percent"
#: Placeholders begin with a sign that is part of words but hardly occurs in texts.
NUMBER, UNIT, NAME = "␀n", "␀u", "␀p"
#: A capitalised word at the start of a sentence, where it is told from other names.
FIRST = "␀f"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _joined_figures(text: Column) -> Column:
    """Decimal and thousands signs become part of their number."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=\d)[.,](?=\d)", "·")


def _split(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _SEPARATORS), "")


def raw_words(text: Column) -> Column:
    """Lower-cased words, one for each word of :func:`template_words`."""
    return _split(_joined_figures(text))


def template_words(text: Column, first: str = NAME) -> Column:
    """Lower-cased words with numbers, units after numbers, and capitalised words replaced.

    ``first`` stands for capitalised words at the start of a sentence.
    """
    # The letter comes first in the patterns: looking back from every character is slow.
    steps = [(rf"(?<=\d )(?i:{UNITS})\b", UNIT), (r"(?<![^\s\p{Punct}])\d[^\s\p{Punct}]*", NUMBER),
             (r"\p{Lu}(?<=[\p{Ll},;] .)[^\s\p{Punct}]*", NAME), (r"\p{Lu}(?<=(?:^|[.!?:\"\n]|[.!?:\"] ).)[^\s\p{Punct}]*", first)]
    return _split(reduce(lambda t, step: F.regexp_replace(t, *step), steps, _joined_figures(text)))


def _windows(words: Column, width: int) -> Column:
    """``position, window`` of all runs of ``width`` words; none for a shorter text."""
    def window(i: Column) -> Column:
        return F.struct(i.alias("position"), F.xxhash64(*(F.get(words, i + k) for k in range(width))).alias("window"))

    return F.when(F.size(words) >= width, F.transform(F.sequence(F.lit(0), F.size(words) - width), window)).otherwise(
        F.array().cast("array<struct<position:int,window:bigint>>"))


def _within(slot: Column, place: Column) -> Column:
    """Whether a pair of words belongs to a pair of equal windows."""
    ahead = slot["item_at"] - place["item_position"]
    return (ahead >= 0) & (ahead < F.col("width")) & (slot["at"] - place["position"] == ahead)


def _covered(places: Column) -> Column:
    """Share of the item's windows that are among ``places``."""
    return F.size(F.array_distinct(F.transform(places, lambda p: p["item_position"]))) / F.col("n_windows")


def _consistent(slots: Column) -> Column:
    """Share of slots that have the document's most frequent value for their item's value; 1 without slots."""
    def most(value: Column) -> Column:
        return let(F.transform(F.filter(slots, lambda s: s["item"] == value), lambda s: s["document"]), lambda found: F.array_max(
            F.transform(F.array_distinct(found), lambda d: F.size(F.filter(found, lambda x: x == d)))))

    values = F.array_distinct(F.transform(slots, lambda s: s["item"]))
    return F.when(F.size(slots) == 0, 1.0).otherwise(
        F.aggregate(F.transform(values, most), F.lit(0), lambda total, n: total + n) / F.greatest(F.size(slots), F.lit(1)))


def _ordinary(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """The words of ``wanted`` (``word``) that are no names: ``texts`` have them in lower case too."""
    cased = texts.select(F.explode(F.split("text", _SEPARATORS)).alias("cased")).withColumn("word", F.lower("cased"))
    return cased.join(small_or_shuffled(wanted), "word").groupBy("word").agg(
        F.avg((F.col("cased") == F.col("word")).cast("int")).alias("lower")).where(F.col("lower") > LOWER_CASE).select("word")


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage``: documents that contain a benchmark item's template.

    ``coverage`` is the share of the item's word windows in the best copy.
    Documents without a match have no row. Null and empty texts, in either
    table, match nothing. An item shorter than the window is one window of its
    own length; an item of placeholders only must be quoted word for word.
    Repeated rows of either table change nothing.
    """
    text, key = F.col("text"), ["doc_id", "item_id", "band"]
    items = stored(benchmark.where("item_id is not null").select(
        "item_id", template_words(text).alias("template"), template_words(text, FIRST).alias("item_kinds"), raw_words(text).alias("item_raw"))
        .where(F.size("template") > 0).distinct().withColumn("width", F.least(F.size("template"), F.lit(WINDOW_WORDS))), "benchmark_items")
    widths = sorted(r["width"] for r in items.select("width").distinct().collect()) or [WINDOW_WORDS]  # at most WINDOW_WORDS numbers
    keys = stored(reduce(DataFrame.union, (items.where(F.col("width") == n).select(
        "item_id", (F.size("template") - n + 1).alias("n_windows"), F.explode(_windows(F.col("template"), n)).alias("w")) for n in widths)).select(
        "item_id", "n_windows", F.col("w.position").alias("item_position"), "w.window"), "benchmark_windows")

    own = docs.select("doc_id", F.explode(let(template_words(text), lambda w: F.concat(*(_windows(w, n) for n in widths)))).alias("w")).select(
        "doc_id", "w.position", "w.window")
    # Bands overlap by half, so distances that differ by up to BAND have one in common.
    band = F.floor((F.col("position") - F.col("item_position")) / BAND)
    copies = stored(own.join(small_or_shuffled(keys), "window").withColumn("band", F.explode(F.array(band, band + 1))).groupBy(key).agg(
        F.max("n_windows").alias("n_windows"), F.collect_set(F.struct("item_position", "position")).alias("places"))
        .where(_covered(F.col("places")) >= coverage), "benchmark_copies")

    texts = docs.select("doc_id", "text").join(small_or_shuffled(copies.select("doc_id").distinct()), "doc_id", "left_semi").distinct()
    pairs = F.array_distinct(F.flatten(F.transform("places", lambda p: F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda k: F.struct(
        (p["item_position"] + k).alias("item_at"), (p["position"] + k).alias("at"))))))
    slots = F.filter(F.transform(pairs, lambda p: F.struct(
        p["item_at"].alias("item_at"), p["at"].alias("at"), F.get("item_kinds", p["item_at"]).alias("item_kind"), F.get("kinds", p["at"]).alias("kind"),
        F.get("item_raw", p["item_at"]).alias("item"), F.get("raw", p["at"]).alias("document"))), lambda s: s["kind"].isin(NUMBER, UNIT, NAME, FIRST))
    aligned = stored(texts.select("doc_id", template_words(text, FIRST).alias("kinds"), raw_words(text).alias("raw")).join(copies, "doc_id").join(
        items, "item_id").select(*key, "n_windows", "width", "places", slots.alias("slots"), F.exists(
            "template", lambda w: ~w.isin(NUMBER, UNIT, NAME)).alias("has_words")), "benchmark_slots")

    unsure = aligned.select(*key, F.explode(F.filter("slots", lambda s: s["item"] != s["document"])).alias("s")).select(*key, "s", F.explode(F.array(
        F.when(F.col("s.item_kind") == FIRST, F.col("s.item")), F.when(F.col("s.kind") == FIRST, F.col("s.document")))).alias("word")).where("word is not null")
    unsure = stored(unsure, "first_words")
    wanted = stored(unsure.select("word").distinct(), "wanted_words")
    ordinary = stored(_ordinary(wanted, docs.select("text").union(benchmark.select("text"))), "ordinary_words")
    wrong = unsure.join(small_or_shuffled(ordinary), "word").groupBy(key).agg(F.collect_set(F.struct("s.item_at", "s.at")).alias("wrong"))

    right = aligned.join(wrong, key, "left").withColumn("wrong", F.coalesce("wrong", F.array().cast("array<struct<item_at:int,at:int>>"))).withColumn(
        "places", F.filter("places", lambda p: ~F.exists("wrong", lambda s: _within(s, p)))).withColumn(
        "slots", F.filter("slots", lambda s: F.exists("places", lambda p: _within(s, p))))
    changed = F.filter("slots", lambda s: s["item"] != s["document"])
    verbatim = let(changed, lambda c: _covered(F.filter("places", lambda p: ~F.exists(c, lambda s: _within(s, p)))))
    return right.withColumn("coverage", _covered(F.col("places"))).where(F.col("coverage") >= coverage).where(
        (verbatim >= coverage) | F.col("has_words") & (_consistent(F.col("slots")) >= CONSISTENT)).groupBy(
        "doc_id", "item_id").agg(F.max("coverage").alias("coverage"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    leaks = stored(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(small_or_shuffled(leaks), "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that contain an item of ``benchmark``."""
    return contaminated(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
