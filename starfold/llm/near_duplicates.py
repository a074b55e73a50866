"""Near-duplicate documents: SetSketch registers, bands, joint estimate, exact check.

**Sets.** A document is the set of its runs of ``words`` words (A-Z read as a-z). Equal
sets form one class; only its smallest document takes part in the search.

**Sketch.** Each register holds the exponentially spaced, truncated minimum of one
random hash over the set: ``floor(1 - log_base(minimum))``. Registers of a union are the
maxima of the registers, so sketches merge, and two registers are equal about as
often as the sets overlap.

**Search.** Classes whose registers agree in a whole band are candidates. In every band
bucket each class is first compared with the smallest one only, which ties a group of
any size together with one row per class. Where a bucket still holds several
components, the classes outside its main component are compared with all others of
the bucket: by likelihood, in blocks of packed sketches, then on full sets in packs of one
component, so that no row exists for a pair unless it links two components.

**Check.** Every link is confirmed on the full sets: ``100 * intersection >= percent * union``.

With the default 40 bands of 6 registers, a pair at 80 % shares a band with probability
0.99999; an estimate rules a pair out only five standard deviations below the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.bytehash import NOT_SPACE, U64, mix, shingles, word_hashes
from starfold.llm.components import components
from starfold.operators.scan import materialize
from starfold.session import ship_package

BANDS = 40
ROWS = 6
SPACING = 1.02
BLOCK = 2048
#: Classes of one component whose full sets are held together.
PACK = 256

_seeds = np.random.Generator(np.random.PCG64(7)).integers(1, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def sketch(items: np.ndarray) -> np.ndarray:
    """Registers of a set of 64-bit hashes."""
    low = np.full(len(_seeds), np.iinfo(np.uint32).max, np.uint32)
    folded = (items >> U64(32)).astype(np.uint32)
    for part in np.array_split(folded, len(folded) // 256 + 1):
        h = part[:, None] * _seeds
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        np.minimum(low, h.min(axis=0), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2**32)
    return np.floor(1 - np.log(exponential) / np.log(SPACING)).astype(np.int16)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity from how often registers are larger, smaller or equal.

    With exponential minima of rates ``u``, ``v`` (what only one set holds, as shares of
    the union) a register is larger in one sketch with probability
    ``-log(1 - u + u / SPACING) / log(SPACING)``, close to ``u`` for narrow spacing; sizes are
    known, so ``u - v`` is fixed and only the overlap is free.
    """
    registers = a.shape[-1]
    above, below = (a > b).sum(-1), (a < b).sum(-1)
    tilt = (size_a - size_b) / np.maximum(size_a + size_b, 1)
    grid = np.linspace(0, 1, 101)[:, None]
    u = np.clip((1 - grid) / 2 + tilt.ravel() * (1 + grid) / 2, 1e-9, 1)
    v = np.clip((1 - grid) / 2 - tilt.ravel() * (1 + grid) / 2, 1e-9, 1)
    chance = lambda x: -np.log(1 - x + x / SPACING) / np.log(SPACING)
    p, q = chance(u), chance(v)
    fits = (above.ravel() * np.log(p) + below.ravel() * np.log(q)
            + (registers - above - below).ravel() * np.log(np.maximum(1 - p - q, 1e-9)))
    fits = np.where((1 - grid) / 2 < np.abs(tilt.ravel()) * (1 + grid) / 2, -np.inf, fits)
    return grid[np.argmax(fits, axis=0), 0].reshape(above.shape)


def least_estimate(percent: int) -> float:
    """Estimates below this rule a pair out."""
    t = percent / 100
    return t - 5 * (t * (1 - t) / len(_seeds)) ** 0.5


def _items(batch: pa.RecordBatch, words: int):
    for text in batch["text"]:
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        yield np.unique(shingles(word_hashes(data, NOT_SPACE), words))


def _fingerprint(items: np.ndarray) -> bytes:
    """128 bits that stand for a set."""
    return np.array([mix(items).sum(dtype=U64), mix(items ^ U64(0x5851F42D4C957F2D)).sum(dtype=U64)]).tobytes()


def _sketches(words: int, extra: list[str]):
    def run(batches):
        for batch in batches:
            sizes, prints, registers = [], [], []
            for items in _items(batch, words):
                sizes.append(len(items))
                prints.append(_fingerprint(items) if len(items) else None)
                registers.append(sketch(items).tobytes() if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(registers, pa.binary()), *[batch[c] for c in extra]],
                names=["doc", "size", "print", "registers", *extra])
    return run


def _matrix(registers) -> np.ndarray:
    return np.frombuffer(b"".join(registers), np.int16).reshape(-1, len(_seeds))


def _bands(batches):
    """The bucket of every band of every class."""
    for batch in batches:
        if batch.num_rows:
            bands = _matrix(batch["registers"].to_pylist()).reshape(-1, BANDS, ROWS).astype(np.int64).view(U64)
            bucket = np.broadcast_to(np.arange(1, BANDS + 1, dtype=U64), bands.shape[:2])
            for i in range(ROWS):
                bucket = mix(bucket * U64(0x9FB21C651E98DF25) + bands[:, :, i])
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.view(np.int64).ravel()), pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(bands))),
                 pa.array(np.repeat(batch["node"].to_numpy(), BANDS))], names=["bucket", "band", "node"])


def _likely(least: float):
    """Pairs whose estimate does not rule them out."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = _matrix(batch["registers_a"].to_pylist()), _matrix(batch["registers_b"].to_pylist())
                keep = similarity(a, b, batch["size_a"].to_numpy(), batch["size_b"].to_numpy()) >= least
                yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep))
    return run


def _across(least: float):
    """Likely pairs between two blocks of one bucket, for classes of different components.

    Each class comes back with its partners as one list per pack. A pair that shares
    several bands is reported in the first of them only.
    """
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                members = row["members"]
                registers = _matrix([x["registers"] for x in members])
                node, label, size, pack = (np.array([x[k] for x in members]) for k in ("node", "label", "size", "pack"))
                found = []
                for x in row["outside"]:
                    own = np.frombuffer(x["registers"], np.int16)
                    # of two classes outside the main component, the larger number looks for the smaller
                    other = np.flatnonzero((label != x["label"]) & ((label == row["main"]) | (node < x["node"])))
                    shared = (registers[other] == own).reshape(-1, BANDS, ROWS).all(-1)
                    other = other[shared.any(1) & (shared.argmax(1) == row["band"])]
                    if len(other):
                        likely = other[similarity(own, registers[other], np.full(len(other), x["size"]), size[other]) >= least]
                        found += [{"a": x["node"], "pack": p, "partners": node[likely][pack[likely] == p].tolist()}
                                  for p in np.unique(pack[likely]).tolist()]
                if found:
                    yield pa.RecordBatch.from_pylist(found, pa.schema([("a", pa.int64()), ("pack", pa.int64()), ("partners", pa.list_(pa.int64()))]))
    return run


def _first_links(percent: int):
    """For each class the first partner of a pack that it reaches the threshold with; one ties it to the pack's component."""
    def run(wanted: pa.Table, pack: pa.Table) -> pa.Table:
        sets = {n: np.frombuffer(i.as_buffer(), U64) for n, i in zip(pack["node"].to_pylist(), pack["member_items"])}
        links = []
        for a, partners, items in zip(wanted["a"].to_pylist(), wanted["partners"].to_pylist(), wanted["items"]):
            own = np.frombuffer(items.as_buffer(), U64)
            for b in partners:
                both = len(np.intersect1d(own, sets[b], assume_unique=True))
                if 100 * both >= percent * (len(own) + len(sets[b]) - both):
                    links.append((a, b))
                    break
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return run


def _confirmed(percent: int):
    """Pairs that reach the threshold on their full sets."""
    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch["items_a"], batch["items_b"]):
                a, b = (np.frombuffer(x.as_buffer(), U64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _with_both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(table.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, hash_col: str | None = None) -> DataFrame:
    """Each document's id, ``n_shingles`` (its set's size), ``component_id`` and ``kept``.

    Documents are linked when their sets reach ``percent`` similarity; ``component_id`` is the
    smallest id reachable over links, ``kept`` marks the document that bears it. A text with
    fewer than ``words`` words is one run. Texts without words (null, empty, white space) and
    documents without an id are linked with nothing and kept. One row per input row comes
    back; repeated ids share one component if their texts do. ``hash_col`` names a column of hashes,
    returned with each row to tell repeated ids apart. Other columns are ignored.
    """
    extra = [hash_col] if hash_col else []
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"), *extra)
    sketches = materialize(
        rows.mapInArrow(_sketches(words, extra), ", ".join(["doc long, size long, print binary, registers binary", *[f"{c} long" for c in extra]]))
        .withColumn("row", F.monotonically_increasing_id()), "sketches")
    known = sketches.where("doc IS NOT NULL AND size > 0")
    classes = materialize(known.groupBy("print").agg(F.min("row").alias("node"), F.min("doc").alias("first_doc")), "classes")
    nodes = materialize(known.select("doc", "size", "registers", "row", "print").join(classes.select("node"), F.col("row") == F.col("node"))
                        .select("node", "doc", "size", "print", "registers"), "nodes")

    in_bands = nodes.select("node", "registers").mapInArrow(_bands, "bucket long, band int, node long")
    buckets = in_bands.groupBy("bucket").agg(F.min("node").alias("pivot"), F.count("*").alias("members")).where("members > 1")
    shared = materialize(in_bands.join(buckets, "bucket"), "buckets")
    least = least_estimate(percent)

    def build(batches):
        for batch in batches:
            items = list(_items(batch, words))
            same = [len(i) > 0 and _fingerprint(i) == p for i, p in zip(items, batch["print"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array([i.tobytes() for i in items], pa.binary())],
                                             names=["node", "items"]).filter(pa.array(same, pa.bool_()))

    def full_sets(members: DataFrame) -> DataFrame:
        """Sets of some classes, built again from their texts."""
        wanted = nodes.select("node", "doc", "print").join(members.distinct(), "node")
        return materialize(rows.join(wanted, "doc").select("node", "print", "text")
                           .mapInArrow(build, "node long, items binary").dropDuplicates(["node"]), "sets")

    to_pivot = shared.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    tried = materialize(_with_both(to_pivot, nodes, "registers", "size").mapInArrow(_likely(least), "a long, b long"), "tried")
    sets = full_sets(tried.select(F.explode(F.array("a", "b")).alias("node")))
    links = materialize(_with_both(tried, sets, "items").mapInArrow(_confirmed(percent), "a long, b long"), "confirmed")
    labels = components(links)

    labelled = (shared.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
                .join(labels.select(F.col("node").alias("pivot"), F.col("label").alias("main")), "pivot", "left")
                .withColumn("main", F.coalesce("main", "pivot")))
    mixed = labelled.groupBy("bucket").agg(F.max(F.col("label") != F.col("main")).alias("open")).where("open").select("bucket")
    in_component = labels.groupBy("label").agg(F.count("*").alias("n"))
    members = (labelled.join(mixed, "bucket").join(nodes.select("node", "size", "registers"), "node").join(in_component, "label", "left")
               .withColumn("pack", F.xxhash64("label", F.pmod(F.xxhash64("node"), F.ceil(F.coalesce("n", F.lit(1)) / PACK))))
               .withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / BLOCK)))
               .withColumn("member", F.struct("node", "label", "size", "registers", "pack")))
    members = materialize(members.select("bucket", "band", "main", "block", "member"), "members")
    everyone = members.groupBy("bucket", "block").agg(F.collect_list("member").alias("members"))
    outside = (members.where(F.col("member.label") != F.col("main")).groupBy("bucket", "band", "main", "block")
               .agg(F.collect_list("member").alias("outside")).drop("block"))
    likely = materialize(outside.join(everyone.drop("block"), "bucket").mapInArrow(_across(least), "a long, pack long, partners array<long>")
                         .groupBy("a", "pack").agg(F.flatten(F.collect_list("partners")).alias("partners")), "likely")
    # a pack that very many classes ask for is copied, so that no task meets them all
    asked = likely.groupBy("pack").agg(F.ceil(F.count("*") / BLOCK).alias("copies"))
    packs = members.select("member.node", "member.pack").distinct().join(asked, "pack")
    sets = full_sets(packs.select("node").unionByName(likely.select(F.col("a").alias("node"))))
    packs = packs.join(sets, "node").select("node", F.col("items").alias("member_items"), "pack", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"))
    wanted = (likely.join(asked, "pack").withColumn("copy", F.pmod(F.xxhash64("a"), F.col("copies")))
              .join(sets.select(F.col("node").alias("a"), "items"), "a").select("a", "partners", "items", F.col("pack").alias("pack"), "copy"))
    more = wanted.groupBy("pack", "copy").cogroup(packs.groupBy("pack", "copy")).applyInArrow(_first_links(percent), "a long, b long")
    links = links.unionByName(materialize(more, "confirmed"))

    found = components(links).join(classes.select("node", "first_doc"), "node")
    found = found.join(found.groupBy("label").agg(F.min("first_doc").alias("component")), "label").select("node", "component")
    of_class = classes.join(found, "node", "left").select("print", F.coalesce("component", "first_doc").alias("component_id"))
    return (sketches.select("doc", "size", "print", *extra).join(of_class, "print", "left")
            .select(F.col("doc").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id"), *extra)
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def near_duplicate_digest(docs: DataFrame) -> DataFrame:
    """Components over runs of four words, at 80 % similarity."""
    return near_duplicates(docs, words=4)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one id kept of each group, columns unchanged.

    An id may repeat with other texts, so what goes is told by the id and a hash of the text.
    """
    key = F.xxhash64("text")
    gone = near_duplicates(docs.select("doc_id", "text", key.alias("_text")), hash_col="_text").where("NOT kept")
    rows = docs.select(F.struct("*").alias("document"), "doc_id", key.alias("_text"))
    return rows.join(gone, ["doc_id", "_text"], "left_anti").select("document.*")
