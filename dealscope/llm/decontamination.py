"""Benchmark passages in documents, found by latent semantic retrieval.

Benchmark items and passages of documents become TF-IDF vectors over the words of
the benchmark.  A randomised singular value decomposition of the items' vectors
gives a latent space of few dimensions, in which a passage near an item is a
candidate even if it was reworded.  Each candidate is then checked on its words:
the longest common subsequence with the item must cover most of it, or a good part
of it and the item's answer as well.  Long items have a vector for each of several
overlapping pieces, since a passage is near a part of them only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.words import in_parts, split_words

STEP = 16
PASSAGE_STEPS = 2
# Longer items are indexed in pieces.
WHOLE_WORDS = 2 * STEP * PASSAGE_STEPS
ANSWER_WORDS = 5
# The items and their words go to every task.
MOST_ITEM_WORDS = 5_000_000

_KEPT = np.full(256, ord(" "), dtype=np.uint8)
_KEPT[128:] = np.arange(128, 256)
for _first, _last in ("09", "az", "AZ"):
    _KEPT[ord(_first):ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)


def plain_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words without ASCII punctuation, and their n + 1 offsets."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.string())])
    _, offsets, data = texts.buffers()
    letters = _KEPT[np.frombuffer(data, dtype=np.uint8)] if data else np.empty(0, dtype=np.uint8)
    return split_words(pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(letters), offset=texts.offset))


def in_pieces(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Pieces of texts, and the number of the text each is from.

    A long text gives runs of a passage's length that overlap by half; others stay whole.
    """
    offsets, words = plain_words(texts)
    owners, pieces = [], []
    for i, text in enumerate(texts.to_pylist()):
        own = [text]
        if offsets[i + 1] - offsets[i] > WHOLE_WORDS:
            listed = words.slice(int(offsets[i]), int(offsets[i + 1] - offsets[i])).to_pylist()
            last = len(listed) - STEP * PASSAGE_STEPS
            own = [" ".join(listed[a:a + STEP * PASSAGE_STEPS]) for a in (*range(0, last, STEP), last)]
        owners += [i] * len(own)
        pieces += own
    return np.array(owners, dtype=np.int64), pa.array(pieces, pa.string())


@dataclass
class Index:
    """Benchmark items in the latent space.

    ``terms`` are the words that carry weight, ``space`` their weighted latent vectors,
    ``pieces`` the unit vectors of the items' pieces, ``norms`` their lengths before and
    ``owners`` the numbers of their items.
    """

    ids: list[int]
    words: list[list[str]]
    answers: list[list[str]]
    terms: pa.Array
    space: np.ndarray
    pieces: np.ndarray
    norms: np.ndarray
    owners: np.ndarray


def _numbers(words: pa.Array, terms: pa.Array) -> np.ndarray:
    """Position of each word among the terms, or -1."""
    return pc.fill_null(pc.index_in(words, value_set=terms), -1).to_numpy(zero_copy_only=False)


def document_frequencies(documents: DataFrame, terms: pa.Array) -> tuple[np.ndarray, int]:
    """In how many documents each term stands, and how many documents there are."""

    def count(batches):
        seen, total = np.zeros(len(terms), dtype=np.int64), 0
        for batch in in_parts(batches):
            offsets, words = plain_words(batch.column("text"))
            numbers = _numbers(words, terms)
            row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[numbers >= 0]
            pairs = np.unique(row * len(terms) + numbers[numbers >= 0])
            seen += np.bincount(pairs % max(1, len(terms)), minlength=len(terms))
            total += batch.num_rows
        found = np.append(np.flatnonzero(seen), -1)
        yield pa.RecordBatch.from_pydict({"term": found, "n": np.append(seen[found[:-1]], total)})

    counted = documents.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    numbers, n = counted["term"].to_numpy(dtype=np.int64), counted["n"].to_numpy(dtype=np.int64)
    out = np.zeros(len(terms), dtype=np.int64)
    out[numbers[numbers >= 0]] = n[numbers >= 0]
    return out, int(n[numbers < 0].sum())


def _vectors(texts: pa.Array, terms: pa.Array, weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of whole texts."""
    offsets, words = plain_words(texts)
    numbers = _numbers(words, terms)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))[numbers >= 0]
    vectors = np.zeros((len(texts), len(terms)), dtype=np.float32)
    np.add.at(vectors, (row, numbers[numbers >= 0]), 1.0)
    return vectors * weights


def latent_space(items: DataFrame, terms: pa.Array, weights: np.ndarray, rank: int, rounds: int = 2) -> np.ndarray:
    """The leading right singular vectors of the items' TF-IDF matrix, by random projection.

    Each round multiplies a thin random matrix by the matrix and its transpose, task by
    task over a few rows at a time; only thin matrices meet on the driver.
    """
    basis = np.random.default_rng(5).standard_normal((len(terms), rank + 10)).astype(np.float32)
    for _ in range(rounds + 1):
        basis = np.linalg.qr(basis)[0].astype(np.float32)

        def multiply(batches, basis=basis):
            total = np.zeros_like(basis)
            for batch in batches:
                _, pieces = in_pieces(batch.column("text"))
                for start in range(0, len(pieces), 1000):
                    rows = _vectors(pieces.slice(start, 1000), terms, weights)
                    total += rows.T @ (rows @ basis)
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

        parts = items.mapInArrow(multiply, "total binary").toLocalIterator()
        basis = sum((np.frombuffer(p[0], dtype=np.float32).reshape(basis.shape) for p in parts), np.zeros_like(basis))
    left, sizes, _ = np.linalg.svd(basis, full_matrices=False)
    return left[:, :rank][:, sizes[:rank] > 1e-6].astype(np.float32)


def build_index(documents: DataFrame, benchmark: DataFrame, rank: int = 128, too_common: float = 0.02) -> Index:
    """Items without words are left out.  Words in more than ``too_common`` of all documents carry no weight,
    unless an item has no others."""
    rows = benchmark.filter(F.length("text") > 0).orderBy("item_id", "text").toArrow().combine_chunks()
    texts = pa.concat_arrays([*rows["text"].chunks, pa.array([], pa.string())])
    offsets, words = plain_words(texts)
    if len(words) > MOST_ITEM_WORDS:
        raise ValueError(f"the benchmark has {len(words)} words; search it in parts of at most {MOST_ITEM_WORDS}")
    listed = words.to_pylist()
    kept = np.flatnonzero(np.diff(offsets) > 0)
    own = [listed[offsets[i]:offsets[i + 1]] for i in kept]
    ids = [rows["item_id"][int(i)].as_py() for i in kept]
    given = rows["answer"].to_pylist() if "answer" in rows.column_names else [None] * len(texts)
    answers = [plain_words(pa.array([given[i]], pa.string()))[1].to_pylist() or w[-ANSWER_WORDS:] for i, w in zip(kept, own)]
    terms = words.unique()
    seen, total = document_frequencies(documents, terms)
    weights = np.log((total + 1) / (seen + 1)).astype(np.float32) + 1e-3
    common = seen > too_common * total
    place = dict(zip(terms.to_pylist(), range(len(terms))))
    needed = np.zeros(len(terms), dtype=bool)
    for item in own:
        numbers = [place[w] for w in item]
        if common[numbers].all():
            needed[numbers] = True
    common &= ~needed
    terms, weights = terms.filter(pa.array(~common)), weights[~common]
    space = latent_space(benchmark.select("text"), terms, weights, rank) if len(terms) else np.zeros((0, 1), np.float32)
    owners, pieces = in_pieces(texts.take(pa.array(kept)))
    vectors = np.concatenate([
        np.zeros((0, space.shape[1]), np.float32),
        *[_vectors(pieces.slice(a, 1000), terms, weights) @ space for a in range(0, len(pieces), 1000)],
    ])
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    return Index(ids, own, answers, terms, space * weights[:, None], vectors / norms[:, None], norms, owners)


def common_subsequence(item: list[str], words: list[str]) -> int:
    """Length of the longest common subsequence; each set bit of ``row`` is a step not yet matched."""
    places: dict[str, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in words:
        if word in places:
            matched = row & places[word]
            row = (row + matched | row - matched) & full
    return len(item) - row.bit_count()


def _passages(numbers: np.ndarray, offsets: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word and latent vector of every passage with a term; passages overlap by half."""
    lengths = np.diff(offsets)
    steps = -(-lengths // STEP)
    first_step = np.cumsum(steps) - steps
    at = np.flatnonzero(numbers >= 0)
    row = np.searchsorted(offsets, at, side="right") - 1
    step = first_step[row] + (at - offsets[row]) // STEP
    used, starts = np.unique(step, return_index=True)
    counts = np.diff(starts, append=len(at))
    sums = np.zeros((len(used), space.shape[1]), dtype=np.float32)
    for place in range(int(counts.max(initial=0))):
        more = np.flatnonzero(counts > place)
        sums[more] += space[numbers[at[starts[more] + place]]]
    row = row[starts]
    # A passage is a step and those after it in the same text; it begins with a step that has a term.
    vectors = sums.copy()
    for ahead in range(1, PASSAGE_STEPS):
        place = np.minimum(np.searchsorted(used, used + ahead), max(0, len(used) - 1))
        follows = (used[place] == used + ahead) & (row[place] == row) if len(used) else np.zeros(0, bool)
        vectors[follows] += sums[place[follows]]
    return row, offsets[row] + (used - first_step[row]) * STEP, vectors


def find_leaks(
    documents: DataFrame, index: Index, nearness: float = 0.3, covered: float = 0.75, covered_with_answer: float = 0.5
) -> DataFrame:
    """``doc_id, item_id, cosine, covered, has_answer`` of every document and item it contains.

    Every passage of every text is compared with all pieces of items, and the text around
    it with the whole item if one is near.  In the cosine, a passage whose vector is
    shorter than the piece's counts as equally long, so one shared word doesn't make a
    candidate.  Null and empty texts contain nothing; repeated rows and
    items give repeated results.
    """
    sizes = np.array([len(w) for w in index.words], dtype=np.int64)

    def search(batches):
        for batch in in_parts(batches):
            offsets, words = plain_words(batch.column("text"))
            row, first, vectors = _passages(_numbers(words, index.terms), offsets, index.space)
            best: dict[tuple[int, int], list] = {}
            for start in range(0, len(row), 20_000) if len(sizes) else ():
                part = vectors[start:start + 20_000]
                cosines = part @ index.pieces.T
                cosines /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), index.norms)
                near, piece = np.nonzero(cosines >= nearness)
                # Of an item's pieces, the nearest stands for it.
                order = np.lexsort((-cosines[near, piece], index.owners[piece], near))
                near, piece = near[order], piece[order]
                _, nearest = np.unique(near * len(sizes) + index.owners[piece], return_index=True)
                near, piece = near[nearest], piece[nearest]
                for i, item, cosine in zip(near.tolist(), index.owners[piece].tolist(), cosines[near, piece].tolist()):
                    text = int(row[start + i])
                    # The item may begin before the passage and end after it.
                    size = int(sizes[item])
                    low = max(int(offsets[text]), int(first[start + i]) - size)
                    high = min(int(offsets[text + 1]), int(first[start + i]) + STEP * PASSAGE_STEPS + size)
                    around = words.slice(low, high - low).to_pylist()
                    share = common_subsequence(index.words[item], around) / size
                    if share < covered_with_answer:
                        continue
                    answer = index.answers[item]
                    answered = common_subsequence(answer, around) == len(answer)
                    if share >= covered or answered:
                        found = [share, answered, cosine]
                        best[text, item] = max(best.get((text, item), found), found)
            ids = batch.column("doc_id").to_pylist()
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([ids[t] for t, _ in best], pa.int64()),
                "item_id": pa.array([index.ids[i] for _, i in best], pa.int64()),
                "cosine": pa.array([b[2] for b in best.values()], pa.float64()),
                "covered": pa.array([b[0] for b in best.values()], pa.float64()),
                "has_answer": pa.array([b[1] for b in best.values()], pa.bool_()),
            })

    return documents.mapInArrow(search, "doc_id long, item_id long, cosine double, covered double, has_answer boolean")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, and which."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return find_leaks(documents, build_index(documents, benchmark))
