"""Rule-based quality of documents: repetition counts and distribution divergence.

Two histograms describe a document: characters by class (letters, capitals, digits,
punctuation, symbols, white space) and words by the language whose most common words they
belong to. References are the median histograms of each language over all its documents.
A document is rejected when even the nearest language is further away than ``MOST_DISTANT`` in
Jensen-Shannon distance. Documents under ``LEAST_JUDGED`` words are too short for that and are
judged by the counts alone.

Everything is built-in column functions; no text leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.operators.scan import materialize

#: The most common words of each language.
COMMON_WORDS = {
    "de": "der die und das den von zu mit ist ein im für auf dem nicht als auch des sich",
    "en": "the of and to in is that it for was with as by are this be at or from on",
    "es": "el la de que y los las se del por con una su para es lo un como al en",
    "fr": "le la les et des du est une dans qui par pour au pas sur plus ce avec il un",
}
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Fewest words for a verdict on the characters, and on the words.
LEAST_JUDGED, LEAST_JUDGED_WORDS = 30, 100
MOST_CHAR_DIVERGENCE, MOST_WORD_DIVERGENCE = 0.2, 0.25

_SPACE = r"[ \t\n\x0B\f\r]"
_SYMBOLS = r"[#*$%&|<>]"
_WINDOW = 5


def _kind(low: Column) -> Column:
    """Number of the first language in which a lower-case word is common, else one more than the last."""
    kind = F
    for i, lang in enumerate(sorted(COMMON_WORDS)):
        kind = kind.when(low.isin(COMMON_WORDS[lang].split()), i)
    return kind.otherwise(len(COMMON_WORDS))


def _shares(counts: list[Column], total: Column) -> Column:
    return F.array(*[F.coalesce(c / total, F.lit(0.0)) for c in counts])


def _runs(words: Column) -> Column:
    """A hash of every run of five words."""
    return F.when(F.size(words) >= _WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW), lambda i: F.xxhash64(*[words[i + k] for k in range(_WINDOW)]))).otherwise(
        F.array().cast("array<bigint>"))


def _measured(docs: DataFrame, text_col: str, lang_col: str, columns: list[str]) -> DataFrame:
    """``columns`` of each input row as ``row``, with its language, counts and both histograms."""
    rows = docs.select(F.struct(*columns).alias("row"), F.col(lang_col).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", _SPACE + "+"), ""))
    rows = rows.select("*", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       F.regexp_count("text", F.lit(_SYMBOLS)).cast("long").alias("n_symbols"), F.length("text").alias("length"),
                       F.regexp_count("text", F.lit(r"\p{Lu}")).alias("capitals"), F.regexp_count("text", F.lit(r"\p{Nd}")).alias("digits"),
                       F.regexp_count("text", F.lit(r"[.,;:!?'()-]")).alias("marks"), F.transform(F.transform("words", F.lower), _kind).alias("kinds"),
                       F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t\x0B\f\r]")).alias("lines"), _runs(F.col("words")).alias("runs"))
    # only texts with a repeated run are sorted to find where it stands
    rows = rows.withColumn("sorted", F.when(F.size(F.array_distinct("runs")) < F.size("runs"),
                                            F.array_sort(F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))))
    same = lambda i, j: F.col("sorted")[i]["run"] == F.col("sorted")[j]["run"]
    last = F.size("sorted") - 1
    rows = rows.withColumn("starts", F.when(F.col("sorted").isNotNull(), F.array_sort(F.filter(F.transform(
        "sorted", lambda x, i: F.when(F.when(i > 0, same(i, F.greatest(i - 1, F.lit(0)))).otherwise(False)
                                      | F.when(i < last, same(i, F.least(i + 1, last))).otherwise(False), x["at"])), lambda x: x.isNotNull()))))
    covered = F.aggregate(F.transform("starts", lambda x, i: F.when(i < F.size("starts") - 1, F.least(
        F.lit(_WINDOW), F.col("starts")[F.least(i + 1, F.size("starts") - 1)] - x)).otherwise(_WINDOW)), F.lit(0), lambda s, x: s + x)
    c = F.col
    chars = [c("length") - c("word_chars"), c("capitals"), c("digits"), c("marks"), c("n_symbols"),
             c("word_chars") - c("capitals") - c("digits") - c("marks") - c("n_symbols")]
    # the difference in size is the number of words of one kind
    kinds = [F.size("kinds") - F.size(F.array_remove("kinds", i)) for i in range(len(COMMON_WORDS) + 1)]
    return rows.select("row", "lang", "n_words", "word_chars", "n_symbols",
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
                       _shares(chars, F.nullif("length", F.lit(0))).alias("chars"), _shares(kinds, F.nullif("n_words", F.lit(0))).alias("kinds"))


def references(measured: DataFrame) -> list[tuple[list[float], list[float]]]:
    """Median character and word histogram of each language, over all documents long enough to be judged.

    Medians keep junk from shaping what it is measured against.
    """
    sizes = {"chars": 6, "kinds": len(COMMON_WORDS) + 1}
    medians = measured.where((F.col("n_words") >= LEAST_JUDGED) & F.col("lang").isNotNull()).groupBy("lang").agg(
        *[F.percentile_approx(F.col(h)[i], 0.5).alias(f"{h}{i}") for h, n in sizes.items() for i in range(n)]).orderBy("lang").collect()
    return [tuple([r[f"{h}{i}"] for i in range(n)] for h, n in sizes.items()) for r in medians]


def _divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, 0 to 1."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def with_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", columns: list[str] | None = None) -> DataFrame:
    """Each input row as ``row`` with its counts, divergences, ``base_failed`` and ``kept``.

    ``columns`` names those that ``row`` carries, by default all. A null text counts as empty and
    fails as too short. Divergences are null for short texts and where no language has a
    reference. Repeated rows are judged each on their own.
    """
    # texts are read once: references and verdicts both rest on the stored counts
    rows = materialize(_measured(docs, text_col, lang_col, columns or docs.columns), "quality")
    known = references(rows)
    nearest = lambda column, k: F.array_min(F.array(*[_divergence(F.col(column), F.array(*map(F.lit, ref[k]))) for ref in known])) if known \
        else F.lit(None).cast("double")
    rows = rows.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       F.when(F.col("n_words") >= LEAST_JUDGED, nearest("chars", 0)).alias("char_divergence"),
                       F.when(F.col("n_words") >= LEAST_JUDGED_WORDS, nearest("kinds", 1)).alias("word_divergence"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    near = F.coalesce(F.col("char_divergence") <= MOST_CHAR_DIVERGENCE, F.lit(True)) & F.coalesce(F.col("word_divergence") <= MOST_WORD_DIVERGENCE, F.lit(True))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & near)


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict per document."""
    return with_quality(docs, columns=["doc_id"]).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "char_divergence", "word_divergence")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, columns unchanged."""
    return with_quality(docs).where("kept").select("row.*")
