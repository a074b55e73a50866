"""Count the tokens of texts by byte-pair merging, without producing token ids.

A word is a linked list of symbols with a heap of adjacent pairs. The pair of the lowest
rank, leftmost among equals, is merged until no known pair is left; the count is the
number of initial symbols minus the number of merges. Characters outside the vocabulary
start as one symbol per UTF-8 byte.

The vocabulary joins nothing across the start of a word, so words are counted one by one
and each task remembers the counts of words it has met.
"""

from __future__ import annotations

import heapq
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.session import ship_package

#: The character that stands for a space at the start of a word.
GAP = "\N{LOWER ONE EIGHTH BLOCK}"
#: Words that a task remembers before it starts anew.
REMEMBERED = 500_000


def count_merged(text: str, ranks: dict[str, int]) -> int:
    """Tokens of one word. ``ranks`` holds every piece; a lower rank is merged first."""
    parts = list(text)
    n = len(parts)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(ranks[p], i, p) for i in range(n - 1) if (p := parts[i] + parts[i + 1]) in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if not parts[i] or j >= n or parts[i] + parts[j] != pair:
            continue  # one of the two was merged with another neighbour meanwhile
        parts[i], parts[j] = pair, ""
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (p := pair + parts[k]) in ranks:
                heapq.heappush(heap, (ranks[p], i, p))
        if (h := before[i]) >= 0 and (p := parts[h] + pair) in ranks:
            heapq.heappush(heap, (ranks[p], h, p))
    return n - merges + sum(len(c.encode()) - 1 for c in text if c not in ranks)


class Counter(dict):
    """Counts of words, worked out when first asked for."""

    def __init__(self, model: bytes):
        super().__init__()
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(self.model.get_piece_size())
               if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        order = sorted(ids, key=lambda i: -self.model.get_score(i))
        rank, last, self.ranks = -1, None, {}
        for i in order:
            rank, last = (rank, last) if self.model.get_score(i) == last else (rank + 1, self.model.get_score(i))
            self.ranks[self.model.id_to_piece(i)] = rank
        if any(GAP in p.lstrip(GAP) for p in self.ranks):
            raise ValueError("the vocabulary has pieces that span words")

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n = count_merged(GAP + word, self.ranks)
        return n

    def count(self, text: str) -> int:
        text = self.model.normalize(text)
        if not text:
            return 0
        if GAP + GAP in text or text[0] != GAP:
            return sum(count_merged(w, self.ranks) if w[0] != GAP or w[1:2] == GAP else self[w[1:]]
                       for w in re.findall(f"{GAP}*[^{GAP}]+|{GAP}+", text))
        return sum(map(self.__getitem__, text[1:].split(GAP)))


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None,
                 limit: int = 4096) -> DataFrame:
    """Each document's id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``).

    ``model`` names a SentencePiece BPE file, by default piece_bpe_32k.model in the folder
    TOKENIZER_DIR. Counts equal that library's, without begin or end tokens. A null text
    counts as empty. One row per input row comes back; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        content = spark.sparkContext.broadcast(f.read())

    def count(batches):
        counter = Counter(content.value)
        for batch in batches:
            texts = batch["text"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], batch["n_bytes"], pa.array([counter.count(t) for t in texts], pa.int64())],
                names=["doc", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("doc"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
            .mapInArrow(count, f"doc {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long")
            .select(F.col("doc").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
