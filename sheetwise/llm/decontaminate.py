"""Documents that give away benchmark items, word for word or reworded.

Benchmark items become TF-IDF vectors; a randomised singular value decomposition, summed over
tasks, gives their latent space.  Every passage of the corpus is placed there and compared
with all items by cosine.  What comes near, or shares a run of words with an item, is then
read closely: how much of the item stands there in order (longest common subsequence), and
whether its telling words do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.memory import frugal
from sheetwise.llm.text import LOWER, window_hashes, word_hashes
from sheetwise.sources.tables import read_table

#: Items searched for in one reading of the corpus; it bounds what tasks receive.
ITEMS_AT_ONCE = 1000
#: Words in a corpus passage, and between the beginnings of two.
PASSAGE, STEP = 48, 12
#: Words in a run that makes a passage worth reading closely, however common they are.
RUN = 5
#: The share of an item's length in the latent space that a passage must reach along it.
COVERED = 0.35
#: How many of an item's rarest words must answer for it: a fifth, and so many at least.
TELLING = 8


def _words(text: bytes | str | None) -> np.ndarray:
    data = text.encode() if isinstance(text, str) else text or b""
    return word_hashes(data.translate(LOWER).split())


def _lookup(vocabulary: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of known words in a text, and their numbers in the sorted vocabulary."""
    number = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    at = np.flatnonzero(vocabulary[number] == words)
    return at, number[at]


def _parts(words: np.ndarray) -> list[np.ndarray]:
    """An item's words in overlapping parts no longer than a corpus passage."""
    last = max(0, len(words) - PASSAGE)
    return [words[at:at + PASSAGE] for at in [*range(0, last, PASSAGE // 2), last]]


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many of the documents each word of the vocabulary occurs; each task counts
    before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for text in batch.column("text"):
                counts[np.unique(_lookup(vocabulary, _words(text.as_py()))[1])] += 1
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["word", "n"])

    total = np.zeros(len(vocabulary), np.int64)
    for word, n in docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "word long, n long").groupBy(
            "word").agg(F.sum("n")).collect():
        total[word] = n
    return total


def latent_space(items: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, rank: int, rounds: int = 2) -> np.ndarray:
    """Main directions of the TF-IDF vectors of the items' parts, one column each, by randomised subspace
    iteration: each task sends one sum over its items, of vocabulary times rank numbers."""
    directions = np.random.default_rng(7).standard_normal((len(vocabulary), rank)).astype(np.float32)
    for _ in range(rounds):
        def run(batches: Iterator[pa.RecordBatch], directions: np.ndarray = directions) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(directions)
            for batch in batches:
                for text in batch.column("text").to_pylist():
                    for number in _parts(_lookup(vocabulary, _words(text))[1]):
                        pull = weights[number] @ directions[number]
                        np.add.at(total, number, weights[number][:, None] * pull)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

        sums = items.select("text").coalesce(4).mapInArrow(run, "total binary").toLocalIterator()
        total = sum(np.frombuffer(r["total"], np.float32).reshape(directions.shape) for r in sums)
        directions = np.linalg.qr(total)[0].astype(np.float32)
    return directions


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with the item's words as bits."""
    where: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for word in text.tolist():
        if found := row & where.get(word, 0):
            row = (row + found | row - found) & full
    return len(item) - row.bit_count()


def _search(docs: DataFrame, items: DataFrame, n_docs: int, rank: int, min_cosine: float, min_common: float, min_telling: float) -> DataFrame:
    known = [(r["item_id"], _words(r["text"])) for r in items.collect()]
    vocabulary = np.unique(np.concatenate([w for _, w in known] + [np.zeros(1, np.uint64)]))
    frequency = document_frequencies(docs, vocabulary)
    # Never zero: a leak in many documents makes its own words common.
    weights = (np.log((1 + n_docs) / (1 + frequency)) + 1).astype(np.float32)
    space = latent_space(items, vocabulary, weights, min(rank, len(vocabulary)))
    placed = weights[:, None] * space
    numbers = [_lookup(vocabulary, w)[1] for _, w in known]
    parts = [_parts(n) for n in numbers]
    owner = np.repeat(np.arange(len(known)), [len(p) for p in parts])
    targets = np.stack([placed[n].sum(axis=0) for of in parts for n in of])
    lengths = np.maximum(np.linalg.norm(targets, axis=1), 1e-9)
    targets /= lengths[:, None]
    rarest = [(u := np.unique(n))[np.argsort(-weights[u], kind="stable")][:max(TELLING, len(u) // 5)] for n in numbers]
    telling = [vocabulary[r] for r in rarest]
    rare_words, rare_items = np.concatenate(rarest), np.repeat(np.arange(len(known)), [len(r) for r in rarest])
    by_word = np.argsort(rare_words, kind="stable")
    rare_items = rare_items[by_word]
    rare_from = np.searchsorted(rare_words[by_word], np.arange(len(vocabulary) + 1))
    enough = min_telling * np.array([len(r) for r in rarest])
    telling_words, item_words = [t.tolist() for t in telling], [w.tolist() for _, w in known]
    longest = max(map(len, item_words))
    runs = [np.unique(window_hashes(w, RUN)) if len(w) >= RUN else w[:0] for _, w in known]
    run_items = np.repeat(np.arange(len(known)), [len(r) for r in runs])
    by_hash = np.argsort(np.concatenate(runs), kind="stable")
    runs, run_items = np.concatenate(runs)[by_hash], run_items[by_hash]

    def shared_runs(words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Passages that share a run of words with an item, as first word and item number."""
        begins = at[:-RUN + 1][at[RUN - 1:] - at[:-RUN + 1] == RUN - 1]
        if not len(begins):
            return np.empty((0, 2), np.int64)
        own = window_hashes(words, RUN)[begins]
        low, high = np.searchsorted(runs, own), np.searchsorted(runs, own, "right")
        n = high - low
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        return np.column_stack([np.repeat(begins // STEP * STEP, n), run_items[place]])

    def candidates(words: np.ndarray) -> np.ndarray:
        """Passages and items that come near each other, as first word and item number."""
        at, number = _lookup(vocabulary, words)
        # A leak holds enough of the item's rarest words, so the document does, too.
        present = np.unique(number)
        low, n = rare_from[present], rare_from[present + 1] - rare_from[present]
        held = np.bincount(rare_items[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)], minlength=len(known))
        likely = held >= enough
        if not likely.any():
            return np.empty((0, 2), np.int64)
        alike = shared_runs(words, at)
        starts = np.arange(0, max(1, len(words) - PASSAGE + STEP), STEP)
        low, high = np.searchsorted(at, starts), np.searchsorted(at, starts + PASSAGE)
        filled = high > low
        starts, low, high = starts[filled], low[filled], high[filled]
        sums = np.concatenate([np.zeros((1, placed.shape[1]), np.float32), np.cumsum(placed[number], axis=0)])
        passages = sums[high] - sums[low]
        size = np.linalg.norm(passages, axis=1)
        some = np.flatnonzero(likely[owner])
        found = np.argwhere(passages @ targets[some].T >= np.maximum(min_cosine * size[:, None], COVERED * lengths[some]))
        both = np.concatenate([alike[likely[alike[:, 1]]], np.column_stack([starts[found[:, 0]], owner[some[found[:, 1]]]])])
        start, item = np.divmod(np.unique(both[:, 0] * len(known) + both[:, 1]), len(known))

        # They stand near each other.  Places of the likely items' rare words, by item and place:
        low, n = rare_from[number], rare_from[number + 1] - rare_from[number]
        place, length = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n), len(words) + 1
        of, near = rare_items[place], np.repeat(at, n)
        rare = np.sort((of * length + near)[likely[of]])
        begin, end = np.maximum(0, start - longest), np.minimum(len(words), start + PASSAGE + longest)
        near = np.searchsorted(rare, item * length + end) - np.searchsorted(rare, item * length + begin)
        return np.column_stack([start, item])[near >= enough[item]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text")):
                words = _words(text.as_py())
                best: dict[int, tuple[float, float, int]] = {}
                near, last, around = candidates(words).tolist(), None, set()
                listed = words.tolist() if near else []
                for start, i in near:
                    # What does not hold enough of an item's words cannot hold them in order.
                    if start != last:
                        last, around = start, set(listed[max(0, start - longest):start + PASSAGE + longest])
                    if (sum(map(around.__contains__, telling_words[i])) < min_telling * len(telling_words[i])
                            or sum(map(around.__contains__, item_words[i])) < min_common * len(item_words[i])):
                        continue
                    item = known[i][1]
                    begin = max(0, start - len(item))
                    region = words[begin:start + PASSAGE + len(item)]
                    common = common_subsequence(item, region) / len(item)
                    answered = float(np.isin(telling[i], region).mean())
                    if common >= min_common and answered >= min_telling:
                        best[i] = max(best.get(i, (0.0, 0.0, 0)), (common, answered, -start))
                rows += [(row, known[i][0], -s, c, a) for i, (c, a, s) in best.items()]
            row, item_id, start, common, answered = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item_id, item_type), pa.array(start, pa.int64()),
                 pa.array(common, pa.float64()), pa.array(answered, pa.float64())],
                ["doc_id", "item_id", "near_word", "common_share", "answer_share"])

    item_type = pa.int64() if items.schema["item_id"].dataType.simpleString() != "string" else pa.string()
    kinds = {"doc_id": docs.schema["doc_id"].dataType.simpleString(), "item_id": "string" if item_type == pa.string() else "long"}
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        frugal(run), f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, near_word long, common_share double, answer_share double")


def leaked_items(
    spark: SparkSession, docs: DataFrame, items: DataFrame, rank: int = 128, min_cosine: float = 0.4,
    min_common: float = 0.6, min_telling: float = 0.5,
) -> DataFrame:
    """``(doc_id, item_id, near_word, common_share, answer_share)``: one row for each document
    and each of ``items(item_id, text)`` that it gives away.

    A passage is a candidate from ``min_cosine`` in the latent space to a part of the item, if
    it is not much shorter there, or if it shares a run of words with the item.  A leak holds
    ``min_common`` of the item's words in order, and ``min_telling`` of its rarest words.  The
    benchmark is the query set: it is searched for in blocks of bounded size, each in a
    reading of the whole corpus, without a shuffle of texts.  Word counts cover all documents.
    Null and empty texts match nothing; repeated documents give repeated answers, repeated items
    count once; an empty
    benchmark gives an empty result."""
    n_docs, numbered = docs.count(), items.select("item_id", "text").filter(F.length(F.trim("text")) > 0).distinct()
    blocks = -(-numbered.count() // ITEMS_AT_ONCE)
    found = None
    for block in range(blocks):
        some = numbered if blocks == 1 else numbered.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        if some.isEmpty():
            continue
        rows = _search(docs, some, n_docs, rank, min_cosine, min_common, min_telling)
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        return docs.select("doc_id").limit(0).select(
            "doc_id", F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("long").alias("near_word"),
            F.lit(None).cast("double").alias("common_share"), F.lit(None).cast("double").alias("answer_share"))
    return found


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that the documents give away."""
    return leaked_items(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
