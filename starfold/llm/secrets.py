"""Find secrets in documents: passwords and keys by their form, and strings that look random.

Plain patterns find assigned values, access keys and long hexadecimal strings. Other long strings are
judged by two Markov models of neighbouring characters: one learned from values the patterns
found, one from ordinary words and identifiers of the same documents. A string whose
log-likelihood ratio favours the first model counts as random.

Everything is built-in column functions.
"""

from __future__ import annotations

from math import log
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, and the group that holds the secret, with its least length.
PATTERNS = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Strings that the models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
_ORDINARY = r"(?<![A-Za-z0-9+/_=.-])[A-Za-z_]{8,}(?![A-Za-z0-9+/_=.-])"
#: Most samples of each kind that the models learn from, chosen by hash.
LABELLED = 5000
#: Least mean log-likelihood ratio of a random string's neighbours.
LEAST_RATIO = 0.5
#: Weight of a character's general share against what follows one state.
PRIOR = 10
#: Characters with their own state; all others share one.
STATES = digits + ascii_letters

_BLOCK = 128
_SPANS = "array<struct<start: bigint, end: bigint>>"


def running_total(numbers: Column) -> Column:
    """Sums of an array up to each place, in blocks, so that long arrays take time in proportion."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _BLOCK).cast("int")), lambda b: F.slice(numbers, b * _BLOCK + 1, _BLOCK))
    sums = F.transform(blocks, lambda block: F.aggregate(block, F.array().cast("array<bigint>"), lambda a, x: F.concat(
        a, F.array(F.coalesce(F.element_at(F.when(F.size(a) > 0, a), -1), F.lit(0).cast("bigint")) + x))))
    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<array<bigint>>").alias("sums"))
    joined = F.aggregate(sums, start, lambda a, s: F.struct((a["total"] + F.element_at(s, -1)).alias("total"), F.concat(
        a["sums"], F.array(F.transform(s, lambda x: x + a["total"]))).alias("sums")))
    return F.flatten(joined["sums"])


def _with_places(rows: DataFrame, text: str, pattern: str, name: str) -> DataFrame:
    """Add ``<name>_found``, all matches of a pattern, and ``<name>_ends``, the places in characters where they end.

    Both are null for texts without a match.
    """
    there = F.col(text).rlike(pattern)
    rows = rows.withColumn(f"{name}_found", F.when(there, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))
    rows = rows.withColumn(f"{name}_rest", F.when(F.col(f"{name}_found").isNotNull(), F.split(text, pattern, -1)))
    widths = F.transform(f"{name}_found", lambda m, i: (F.length(m) + F.length(F.get(F.col(f"{name}_rest"), i))).cast("bigint"))
    return rows.withColumn(f"{name}_widths", widths).withColumn(f"{name}_ends", running_total(F.col(f"{name}_widths")))


def _spans(name: str, holds) -> Column:
    """Start and end of the matches for which ``holds(match)``."""
    found, ends = F.col(f"{name}_found"), F.col(f"{name}_ends")
    spans = F.transform(found, lambda m, i: F.when(holds(m), F.struct((F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"))))
    return F.coalesce(F.filter(spans, lambda s: s.isNotNull()), F.array().cast(_SPANS))


def labelled_samples(texts: DataFrame, most: int = LABELLED) -> tuple[DataFrame, DataFrame]:
    """Up to ``most`` random strings, those the patterns find, and as many ordinary words, each as ``value``."""
    secret = F.concat(*[F.regexp_extract_all("text", F.lit(p), F.lit(group)) for _, p, group, _ in PATTERNS])
    known = texts.where(F.col("text").rlike("|".join(p for _, p, *_ in PATTERNS))).select("text", F.explode(secret).alias("value"))
    words = texts.select("text", F.explode(F.regexp_extract_all("text", F.lit(_ORDINARY), F.lit(0))).alias("value"))
    # the text is part of the hash, so a common word is as common among the samples
    chosen = lambda rows: rows.select("value", F.xxhash64("value", "text").alias("at")).orderBy("at", "value").limit(most).select("value")
    return chosen(known.where(F.col("value").rlike("[0-9]") & (F.length("value") >= 12))), chosen(words)


def _states(value: Column) -> Column:
    """Number of each character's state; 0 for those without their own."""
    return F.transform(F.split(value, ""), lambda c: F.call_function("locate", c, F.lit(STATES)))


def learn_ratios(random: DataFrame, ordinary: DataFrame) -> list[float] | None:
    """Log-likelihood ratio of every pair of neighbouring states; none without samples of both kinds."""
    size = len(STATES) + 1
    counts = []
    for samples in (random, ordinary):
        steps = samples.select(_states(F.col("value")).alias("s")).where(F.size("s") > 1).select(F.explode(F.transform(
            F.sequence(F.lit(1), F.size("s") - 1), lambda i: F.get(F.col("s"), i - 1) * size + F.get(F.col("s"), i))).alias("step"))
        counts.append({r.step: r["count"] for r in steps.groupBy("step").count().collect()})
    if not all(counts):
        return None
    shares = []
    for found in counts:
        before, after = ([sum(found.get(a * size + b, 0) if first else found.get(b * size + a, 0) for b in range(size)) for a in range(size)] for first in (True, False))
        # a state seldom seen is followed as states are on the whole
        common = [(n + 0.5) / (sum(after) + 0.5 * size) for n in after]
        shares.append([(found.get(i, 0) + PRIOR * common[i % size]) / (before[i // size] + PRIOR) for i in range(size * size)])
    return [log(r / o) for r, o in zip(*shares)]


def mean_ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's neighbouring characters."""
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in ratios)), " ").cast("array<double>")
    # a value's states are found once, then read for every step
    total = F.aggregate(_states(value), F.struct(F.lit(-1).alias("before"), F.lit(0.0).alias("sum")), lambda a, s: F.struct(
        s.alias("before"), (a["sum"] + F.when(a["before"] >= 0, F.get(table, a["before"] * (len(STATES) + 1) + s)).otherwise(0.0)).alias("sum")))
    return total["sum"] / F.greatest(F.length(value) - 1, F.lit(1))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_labelled: int = LABELLED) -> DataFrame:
    """Per document the ``found`` spans by kind: ``assign``, ``access``, ``hex`` and ``random``, in characters.

    Spans of one kind do not overlap, and random ones overlap with no other. A null text has
    none. Where the documents hold no samples to learn from, nothing is called random.
    Repeated rows are scanned each; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ratios = learn_ratios(*labelled_samples(rows.select("text"), most_labelled))
    rows = rows.withColumn("open", F.col("text"))
    for kind, pattern, group, least in PATTERNS:
        rows = _with_places(rows, "text", pattern, kind)
        long = lambda m, p=pattern, g=group, n=least: F.length(F.regexp_extract(m, p, g)) >= n
        rows = rows.withColumn(kind, _spans(kind, long))
        # what is found is blanked, so that it is not judged again
        if ratios:
            blank = lambda m: F.repeat(F.lit(" "), F.length(m))
            rows = rows.withColumn("open", F.when(F.col("open").rlike(pattern), F.array_join(F.zip_with(
                F.split("open", pattern, -1), F.regexp_extract_all("open", F.lit(pattern), F.lit(0)),
                lambda rest, m: F.concat(rest, F.coalesce(blank(m), F.lit("")))), "")).otherwise(F.col("open")))
    if ratios:
        rows = _with_places(rows, "open", TOKEN, "token").withColumn("random", _spans("token", lambda m: mean_ratio(m, ratios) >= LEAST_RATIO))
    else:
        rows = rows.withColumn("random", F.array().cast(_SPANS))
    return rows.select(F.col("id").alias(id_col), F.struct(*[k for k, *_ in PATTERNS], "random").alias("found"))


def _numbered(kind: int):
    return lambda s: F.struct(s["start"], F.lit(kind).alias("kind"), s["end"])


def _listed(found: str, kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, by start and then in the order of the kinds."""
    spans = F.concat(*[F.transform(F.col(found)[k], _numbered(i)) for i, k in enumerate(kinds)])
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_digest(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets the patterns find, a hash of their places, and all places."""
    kinds = [k for k, *_ in PATTERNS]
    return find_secrets(docs).select("doc_id", *[F.size(F.col("found")[k]).cast("long").alias(f"n_{k}") for k in kinds],
                                     F.sha2(_listed("found", kinds), 256).alias("base_sha256"), _listed("found", [*kinds, "random"]).alias("spans"))
