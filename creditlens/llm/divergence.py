"""Quality rules: documents whose letters or common words are spread unlike their language's.

Everything is a column expression or an aggregation.  One pass measures every document and
keeps its short words.  A language's references are means over its documents that pass the
plain rules, so neither junk nor a few very long documents decide them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditlens.llm.storage import stored
from creditlens.sources.tables import bounded_broadcast

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
# Classes of characters, taken out of a text one after the other; what is left is the last class.
CLASSES = ("[a-z]+", r"[\x20\x09-\x0D]+", r"[^\x00-\x7F]+", "[A-Z]+", "[0-9]+", r"[.,;:'\"()!?-]+")
SYMBOLS = "[#*$%&|<>]+"
# Words of a window that should not repeat within its text.
WINDOW = 5
# The most common words of a language are bins of a histogram.  They are short in any
# language, so longer words aren't counted and the vocabulary stays small.
COMMON_WORDS = 24
COMMON_LETTERS = 5
# Texts with fewer words, and languages with fewer documents, are not judged by their histograms.
LEAST_WORDS = 50
LEAST_DOCUMENTS = 20
# The largest distances to a language's references, 0 to 1, for endless texts.  Chance alone
# takes shorter ones further away, by about one over the root of their number of words.
CHARACTER_DISTANCE = 0.15
WORD_DISTANCE = 0.25
# Shares are added as whole numbers of this size, so sums don't depend on their order.
UNIT = 1e9
MAX_LANGUAGES = 5_000


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two histograms whose bins are shares."""

    def term(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    bins = F.zip_with(p, q, lambda x, y: term(x, y) + term(y, x))
    return F.sqrt(F.abs(F.aggregate(bins, F.lit(0.0), lambda a, x: a + x)) / 2)


def repeated_words(df: DataFrame, words: str, name: str) -> DataFrame:
    """Count the words of each array that lie in a window found twice or more in it.

    Windows are told apart by 64-bit hashes.  Only arrays with a repeated one are sorted.
    """
    # The hash of a window comes from those of its first two, its first four and its last word.
    df = df.withColumn("_two", F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn("_four", F.zip_with("_two", F.slice("_two", 3, F.size(words)), lambda a, b: F.xxhash64(a, b)))
    windows = F.slice(F.zip_with("_four", F.slice(words, 5, F.size(words)), lambda a, b: F.xxhash64(a, b)), 1, F.size(words) - 4)
    df = df.withColumn("_windows", F.when(F.size(words) > WINDOW, windows))
    again = F.size("_windows") > F.size(F.array_distinct("_windows"))
    df = df.withColumn("_sorted", F.when(again, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def beside(x: Column, k: Column) -> Column:
        return F.coalesce(F.get("_sorted", k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get("_sorted", k + 1)["h"] == x["h"], F.lit(False))

    places = F.transform(F.filter("_sorted", beside), lambda x: x["i"])
    df = df.withColumn("_places", F.sort_array(places))
    covered = F.transform("_places", lambda p, k: F.least(F.coalesce(F.get("_places", k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0), lambda a, x: a + x)
    return df.withColumn(name, F.coalesce(total, F.lit(0)).cast("long")).drop("_two", "_four", "_windows", "_sorted", "_places")


def measure(docs: DataFrame) -> DataFrame:
    """One row per document: plain measures, the number of characters in each class, and its short words in lower case."""
    df = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("_left"))
    lines = F.filter(F.split("_left", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    trimmed = F.btrim("_left", F.lit(SPACES))
    df = df.select("*", lines.alias("_lines"), F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")).alias("_words"))
    df = df.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")).drop("_lines")
    counts = []
    for k, pattern in enumerate(CLASSES):
        df = df.withColumn("_rest", F.regexp_replace("_left", pattern, ""))
        df = df.withColumn(f"_class{k}", F.length("_left") - F.length("_rest")).drop("_left").withColumnRenamed("_rest", "_left")
        counts.append(f"_class{k}")
    df = df.withColumn(f"_class{len(CLASSES)}", F.length("_left"))
    counts.append(f"_class{len(CLASSES)}")
    short = F.transform(F.filter("_words", lambda w: F.length(w) <= COMMON_LETTERS), lambda w: F.lower(w))
    df = repeated_words(df, "_words", "n_repeat_words")
    return df.select(
        "doc_id", "lang",
        F.size("_words").cast("long").alias("n_words"),
        sum((F.col(c) for k, c in enumerate(counts) if k != 1), F.lit(0)).cast("long").alias("word_chars"),
        (F.length("_left") - F.length(F.regexp_replace("_left", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        "n_dup_lines", "n_repeat_words", F.array(*counts).alias("classes"), short.alias("short"),
    )


def references(measured: DataFrame) -> DataFrame:
    """Per language: mean shares of the character classes, the most common words and their mean shares.

    Only documents that pass the plain rules and have enough words count, each as much as any other.
    """
    sound = measured.where(~F.col("base_failed") & (F.col("n_words") >= LEAST_WORDS))
    size = F.aggregate("classes", F.lit(0), lambda a, x: a + x)
    sums = [F.sum((F.col("classes")[k] / size * UNIT).cast("long")) for k in range(len(CLASSES) + 1)]
    letters = sound.groupBy("lang").agg(F.count("*").alias("docs"), F.array(*sums).alias("sums")).where(F.col("docs") >= LEAST_DOCUMENTS)
    words = sound.select("lang", F.explode("short").alias("word"), (UNIT / F.col("n_words")).cast("long").alias("part"))
    words = words.groupBy("lang", "word").agg(F.sum("part").alias("part"))
    first = Window.partitionBy("lang").orderBy(F.desc("part"), "word")
    words = words.withColumn("place", F.row_number().over(first)).where(F.col("place") <= COMMON_WORDS)
    words = words.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "word", "part"))).alias("top"))
    return letters.join(words, "lang").select(
        "lang", F.transform("sums", lambda x: x / UNIT / F.col("docs")).alias("usual_classes"),
        "top.word", F.transform("top.part", lambda x: x / UNIT / F.col("docs")).alias("usual_words"),
    )


def distances(measured: DataFrame, usual: DataFrame) -> DataFrame:
    """Add the distances of each document's histograms to its language's references, null where they are no evidence.

    ``row`` tells the documents apart.
    """
    common = bounded_broadcast(usual.select("lang", F.posexplode("word").alias("bin", "word")), MAX_LANGUAGES * COMMON_WORDS)
    # All words of a document are in one task, which sends one row for it.
    counts = (
        measured.where(F.col("n_words") >= LEAST_WORDS).select("row", "lang", F.explode("short").alias("word")).join(common, ["lang", "word"])
        .groupBy("row").agg(F.array(*[F.count_if(F.col("bin") == k) for k in range(COMMON_WORDS)]).alias("_counts"))
    )
    df = measured.drop("short").join(bounded_broadcast(usual, MAX_LANGUAGES), "lang", "left").join(counts, "row", "left")
    shares = F.transform(F.coalesce("_counts", F.array_repeat(F.lit(0).cast("long"), COMMON_WORDS)), lambda x: x / F.greatest("n_words", F.lit(1)))
    df = df.withColumn("_shares", shares)

    def whole(shares: str) -> Column:
        """With a first bin for all other words."""
        return F.concat(F.array(1 - F.aggregate(shares, F.lit(0.0), lambda a, x: a + x)), shares)

    size = F.aggregate("classes", F.lit(0), lambda a, x: a + x)
    enough = F.col("n_words") >= LEAST_WORDS
    return df.select(
        *[c for c in measured.columns if c != "short"],
        F.when(enough, js_distance(F.transform("classes", lambda x: x / size), F.col("usual_classes"))).alias("character_distance"),
        F.when(enough, js_distance(whole("_shares"), whole("usual_words"))).alias("word_distance"),
    )


def judge_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Judge each document ``(doc_id, lang, text)`` by plain rules and by its distance to its language.

    Words are separated by ASCII white space.  Rows ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, character_distance, word_distance)``.  ``base_failed`` is true below 10 words, or if over a fifth of
    them lie in repeated 5-word windows.  Other documents are kept unless a distance exceeds its
    limit; short texts and rare languages have no distances and are kept.  A null text has no
    words; documents without a language are a language of their own.
    """
    measured = measure(docs).withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    measured = stored(spark, measured.withColumn("row", F.monotonically_increasing_id()), "measured_documents")
    usual = stored(spark, references(measured), "language_references")
    chance = 1 / F.sqrt(F.greatest("n_words", F.lit(1)))
    far = (F.col("character_distance") > CHARACTER_DISTANCE + chance) | (F.col("word_distance") > WORD_DISTANCE + chance)
    return distances(measured, usual).withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance",
    )


def judge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``judge_documents`` over the documents of a data folder."""
    return judge_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
