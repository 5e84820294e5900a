"""Language-model scores by deleted interpolation.

The probability of a word after another mixes three estimates: how often it
followed that word, how often it occurs at all, and a uniform
share.  How far to trust each depends on how often the context was seen, so contexts
fall into buckets by frequency, each with its own mixture weights.  The weights are
learned by expectation-maximisation on held-out counts: every training token in turn
is left out of the counts that predict it.

The counts of the most frequent words go to every task.  All other words first meet
by word, where they are counted, and take their count along to their context.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.packed import bucket_of, pack_rows, press, release, unpack_rows
from dealscope.llm.words import combine, hash_words, in_parts, split_words

# About so many words are listed for every task.
LISTED_WORDS = 1 << 19
# Listed words are coded by their place in the list, others by 31 bits of their hash above this bit.
UNLISTED = np.uint32(1 << 31)
CONTEXT_BUCKETS = 24
# Estimates are binned by their logarithm for the weights: steps in a decade, decades.
STEPS, DECADES = 8, 10
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
# A context with at least this share of all tokens is spread over tasks; there are few such words.
HOT_SHARE = 1 / 2000


def held_out(doc_ids: list[int | None]) -> np.ndarray:
    """Documents that the model doesn't learn from: one in five, by the checksum of the id as text."""
    return np.array([zlib.crc32(str("" if i is None else i).encode()) % 5 == 1 for i in doc_ids], dtype=bool)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, context and word of each token; an end follows the last word of each text."""
    offsets, words = split_words(texts)
    words = np.insert(hash_words(words), offsets[1:], END)
    offsets = offsets + np.arange(len(offsets))
    contexts = np.concatenate([words[-1:], words[:-1]])
    contexts[offsets[:-1]] = START
    return np.repeat(np.arange(len(texts)), np.diff(offsets)), contexts, words


class Unigrams:
    """Totals of a corpus and the counts of its most frequent words: small, whatever the corpus size."""

    def __init__(self, rows: list):
        self.tokens, self.words, all_words = (sum(row[c] for row in rows) for c in ("tokens", "words", "all_words"))
        self.all_words = max(1, all_words)
        listed = np.concatenate([np.empty(0, np.uint64), *[np.frombuffer(row["listed"], np.uint64) for row in rows]])
        counts = np.concatenate([np.empty(0, np.int64), *[np.frombuffer(row["counts"], np.int64) for row in rows]])
        # Frequent words get small codes, which take less room.
        order = np.argsort(-counts, kind="stable")
        listed, self.counts = listed[order], counts[order]
        by_word = np.argsort(listed)
        self.listed, self.codes = listed[by_word], by_word.astype(np.uint32)
        hot = (self.counts >= HOT_SHARE * self.tokens)[by_word]
        # Nothing follows an end, and as many training texts begin as end.
        contexts = np.where(self.listed[hot] == END, START, self.listed[hot])
        by_context = np.argsort(contexts)
        self.hot, self.hot_counts = contexts[by_context], self.counts[by_word][hot][by_context]

    def code(self, words: np.ndarray) -> np.ndarray:
        """A 32-bit code for each word."""
        found, place = np.unique(words, return_inverse=True)
        codes = (found >> np.uint64(33)).astype(np.uint32) | UNLISTED
        listed = _place(found, self.listed)
        codes[listed >= 0] = self.codes[listed[listed >= 0]]
        return codes[place]

    def counts_of(self, codes: np.ndarray, unlisted: np.ndarray) -> np.ndarray:
        """Training count of each coded word; ``unlisted`` has those of the unlisted ones, in their order."""
        counts = np.empty(len(codes), dtype=np.float32)
        listed = codes < UNLISTED
        counts[listed] = self.counts[codes[listed]]
        counts[~listed] = unlisted
        return counts


def count_words(documents: DataFrame, buckets: int, listed_words: int = LISTED_WORDS) -> Unigrams:
    """Training counts of all words; the vocabulary is that of the whole corpus."""

    def deal(batches):
        for batch in batches:
            row, _, words = _tokens(batch.column("text"))
            learned = ~held_out(batch.column("doc_id").to_pylist())
            found, place = np.unique(words, return_inverse=True)
            counts = np.bincount(place, weights=learned[row], minlength=len(found)).astype(np.uint32)
            yield pack_rows(bucket_of(found, buckets), word=found, n=counts)

    def add(batches):
        word, n = unpack_rows(batches, word="u8", n="u4")
        if len(word) == 0:
            return
        found, place = np.unique(word, return_inverse=True)
        counts = np.bincount(place, weights=n).astype(np.int64)
        # Words are dealt by hash, so the most frequent of each bucket are about the most frequent of all.
        hot = (counts >= HOT_SHARE * counts.sum()) & (counts > 0)
        listed = np.argsort(-counts, kind="stable")[:max(listed_words // buckets, int(hot.sum()))]
        listed = listed[counts[listed] > 0]
        yield pa.RecordBatch.from_pylist([{
            "tokens": int(counts.sum()), "words": int((counts > 0).sum()), "all_words": len(found),
            "listed": found[listed].tobytes(), "counts": counts[listed].tobytes(),
        }])

    dealt = documents.mapInArrow(deal, "bucket int, word binary, n binary").repartitionById(buckets, "bucket")
    return Unigrams(dealt.mapInArrow(add, "tokens long, words long, all_words long, listed binary, counts binary").collect())


def _place(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Position of each value in the sorted ``known``, or -1."""
    if len(known) == 0:
        return np.full(len(values), -1)
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[place] == values, place, -1)


def _bucket(context: np.ndarray, code: np.ndarray, hot: np.ndarray, buckets: int) -> np.ndarray:
    """All pairs of a context go to one bucket, but those of hot contexts, whose counts every task knows, are dealt by pair."""
    return np.where(_place(context, hot) >= 0, bucket_of(combine(context, code.astype(np.uint64)), buckets), bucket_of(context, buckets))


def _pack_pairs(context: np.ndarray, code: np.ndarray, hot: np.ndarray, buckets: int, **more: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket; a context is sent once, with its number of pairs.

    ``own``, the words' training counts, is sent for unlisted words only.
    """
    bucket = _bucket(context, code, hot, buckets)
    order = np.lexsort((context, bucket))
    bucket, context = bucket[order], context[order]
    columns = {"word": code[order]} | {k: v[order] if len(v) else v for k, v in more.items()}
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(order)]])
    rows: dict[str, list] = {name: [] for name in ("bucket", "context", "pairs", *columns)}
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a < b:
            starts = np.concatenate([[0], np.flatnonzero(np.diff(context[a:b])) + 1])
            rows["bucket"].append(int(bucket[a]))
            rows["context"].append(press(context[a:b][starts]))
            rows["pairs"].append(press(np.diff(starts, append=b - a).astype(np.uint32)))
            for name, column in columns.items():
                rows[name].append(press(column[a:b]))
    return pa.RecordBatch.from_arrays(
        [pa.array(rows["bucket"], pa.int32()), *[pa.array(v, pa.binary()) for k, v in rows.items() if k != "bucket"]], list(rows)
    )


def _totals(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Sum of ``n`` over all rows with each row's key."""
    _, place = np.unique(keys, return_inverse=True)
    return np.bincount(place, weights=n).astype(np.uint32)[place]


def _context_counts(context: np.ndarray, n: np.ndarray, unigrams: Unigrams) -> np.ndarray:
    """Training count of each row's context."""
    found, place = np.unique(context, return_inverse=True)
    counts = np.bincount(place, weights=n).astype(np.int64)
    hot = _place(found, unigrams.hot)
    counts[hot >= 0] = unigrams.hot_counts[hot[hot >= 0]]
    return counts[place]


def _frequency(counts: np.ndarray) -> np.ndarray:
    """Bucket of a context by the binary logarithm of its count; 0 for one that was never seen."""
    return np.minimum(np.frexp(np.maximum(counts, 0))[1], CONTEXT_BUCKETS - 1)


def _bin(estimates: np.ndarray) -> np.ndarray:
    """0 for an estimate of 0, else 1 and more by its logarithm."""
    logs = np.log10(np.maximum(estimates, 1e-30))
    return np.where(estimates > 0, np.clip((logs + DECADES) * STEPS, 0, STEPS * DECADES - 1).astype(np.int64) + 1, 0)


def learn_weights(documents: DataFrame, unigrams: Unigrams, buckets: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights of each context bucket, for the pair, word and uniform estimates.

    The estimates with one occurrence left out are summed in bins, so the driver gets
    a table of fixed size and runs all rounds on it.
    """

    def pairs_of(batches, listed):
        for batch in in_parts(batches):
            row, contexts, words = _tokens(batch.column("text"))
            codes = unigrams.code(words)
            used = ~held_out(batch.column("doc_id").to_pylist())[row] & ((codes < UNLISTED) == listed)
            contexts, words, codes = contexts[used], words[used], codes[used]
            _, first, n = np.unique(combine(contexts, words), return_index=True, return_counts=True)
            yield contexts[first], words[first], codes[first], n.astype(np.uint32)

    def deal(batches):
        for contexts, _, codes, n in pairs_of(batches, True):
            yield _pack_pairs(contexts, codes, unigrams.hot, buckets, own=_NONE, n=n)

    def deal_unlisted(batches):
        for contexts, words, _, n in pairs_of(batches, False):
            yield pack_rows(bucket_of(words, buckets), context=contexts, word=words, n=n)

    def count_unlisted(batches):
        context, word, n = unpack_rows(batches, context="u8", word="u8", n="u4")
        yield _pack_pairs(context, unigrams.code(word), unigrams.hot, buckets, own=_totals(word, n), n=n)

    def estimate(batches):
        context, pairs, word, own, n = unpack_rows(batches, context="u8", pairs="u4", word="u4", own="u4", n="u4")
        if len(context) == 0:
            return
        context = np.repeat(context, pairs)
        own = unigrams.counts_of(word, own)
        _, first, place = np.unique(combine(context, word.astype(np.uint64)), return_index=True, return_inverse=True)
        seen = np.bincount(place, weights=n)
        all_of_context = _context_counts(context, n, unigrams)[first]
        # Of the pair's occurrences, each is predicted from the others.
        follows = (seen - 1) / np.maximum(all_of_context - 1, 1)
        occurs = (own[first].astype(np.float64) - 1) / max(unigrams.tokens - 1, 1)
        width = STEPS * DECADES + 1
        key = (_frequency(all_of_context - 1) * width + _bin(follows)) * width + _bin(occurs)
        keys, place = np.unique(key, return_inverse=True)
        yield pa.RecordBatch.from_pydict({
            "key": pa.array(keys), "n": np.bincount(place, weights=seen),
            "follows": np.bincount(place, weights=seen * follows), "occurs": np.bincount(place, weights=seen * occurs),
        })

    unlisted = documents.mapInArrow(deal_unlisted, "bucket int, context binary, word binary, n binary").repartitionById(buckets, "bucket")
    dealt = documents.mapInArrow(deal, _PAIRS + ", n binary").union(
        unlisted.mapInArrow(count_unlisted, _PAIRS + ", n binary")
    ).repartitionById(buckets, "bucket")
    binned = dealt.mapInArrow(estimate, "key long, n double, follows double, occurs double").groupBy("key").agg(
        *[F.sum(c).alias(c) for c in ("n", "follows", "occurs")]
    ).toPandas()
    width = STEPS * DECADES + 1
    n, level = binned["n"].to_numpy(), binned["key"].to_numpy() // width**2
    estimates = np.column_stack([
        binned["follows"] / n, binned["occurs"] / n, np.full(len(n), 1 / unigrams.all_words)
    ]) if len(n) else np.empty((0, 3))
    weights = np.tile([0.4, 0.4, 0.2], (CONTEXT_BUCKETS, 1))
    weights[0] = [0.0, 0.7, 0.3]
    first = weights
    for _ in range(rounds):
        parts = weights[level] * estimates
        parts *= (n / np.maximum(parts.sum(axis=1), 1e-300))[:, None]
        total = np.column_stack([np.bincount(level, weights=p, minlength=CONTEXT_BUCKETS) for p in parts.T])
        # One token's worth of the first weights keeps a bucket without data as it is, and words
        # that training never saw possible in every bucket.
        total = total + first
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


_PAIRS = "bucket int, context binary, pairs binary, word binary, own binary"
_NONE = np.empty(0, dtype=np.uint32)
_NO_ID = -(2**63)


def _pack_tokens(
    context: np.ndarray, code: np.ndarray, doc: np.ndarray, ids: np.ndarray, learned: np.ndarray,
    hot: np.ndarray, buckets: int, own: np.ndarray = _NONE,
) -> pa.RecordBatch:
    """Pairs with the document they stand in, of at most 65,536; each row names only the documents that it has pairs of."""
    packed = _pack_pairs(context, code, hot, buckets, own=own, doc=doc.astype(np.uint16))
    docs, names, flags = [], [], []
    for numbers in packed.column("doc"):
        present, place = np.unique(release(numbers.as_buffer(), "u2"), return_inverse=True)
        docs.append(press(place.astype(np.uint16)))
        names.append(press(ids[present]))
        flags.append(press(learned[present]))
    columns = [pa.array(x, pa.binary()) for x in (docs, names, flags)]
    return pa.RecordBatch.from_arrays([*packed.columns[:-1], *columns], [*packed.schema.names[:-1], "doc", "ids", "learned"])


def score_texts(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", listed_words: int = LISTED_WORDS
) -> DataFrame:
    """log10 probability of every text under the mixture and under smoothed word counts.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are the words and one end; a null or empty text has just the end.  Rows
    that share an id, or have none, are scored together in one row.  The model learns
    from four in five documents (see :func:`held_out`) and scores all.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    unigrams = count_words(rows, buckets, listed_words)
    weights = learn_weights(rows, unigrams, buckets)
    n, v = unigrams.tokens, unigrams.words
    log_base = lambda counts: np.log10((counts + 0.5) / (n + 0.5 * (v + 1)))

    def tokens_of(batches, listed):
        for whole in in_parts(batches):
            for start in range(0, whole.num_rows, 1 << 16):
                batch = whole.slice(start, 1 << 16)
                row, contexts, words = _tokens(batch.column("text"))
                codes = unigrams.code(words)
                used = (codes < UNLISTED) == listed
                ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
                learned = ~held_out(batch.column("doc_id").to_pylist())
                yield contexts[used], words[used], codes[used], row[used], ids, learned

    def deal(batches):
        for contexts, _, codes, row, ids, learned in tokens_of(batches, True):
            yield _pack_tokens(contexts, codes, row, ids, learned, unigrams.hot, buckets)

    def deal_unlisted(batches):
        for contexts, words, _, row, ids, learned in tokens_of(batches, False):
            yield pack_rows(bucket_of(words, buckets), context=contexts, word=words, id=ids[row], learned=learned[row])

    def count_unlisted(batches):
        context, word, ids, learned = unpack_rows(batches, context="u8", word="u8", id="i8", learned="?")
        code, own = unigrams.code(word), _totals(word, learned)
        order = np.argsort(_bucket(context, code, unigrams.hot, buckets), kind="stable")
        for start in range(0, len(order), 1 << 16):
            part = order[start:start + (1 << 16)]
            names, first, doc = np.unique(ids[part], return_index=True, return_inverse=True)
            yield _pack_tokens(context[part], code[part], doc, names, learned[part][first], unigrams.hot, buckets, own[part])

    def score(batches):
        parts: dict[str, list[np.ndarray]] = {k: [] for k in ("context", "word", "own", "doc", "ids", "learned")}
        docs = 0
        for batch in batches:
            for row in batch.to_pylist():
                read = lambda name, kind: release(row[name], kind)
                parts["context"].append(np.repeat(read("context", "u8"), read("pairs", "u4")))
                parts["word"].append(read("word", "u4"))
                parts["own"].append(read("own", "u4"))
                parts["doc"].append(read("doc", "u2").astype(np.uint32) + np.uint32(docs))
                parts["ids"].append(read("ids", "i8"))
                parts["learned"].append(read("learned", "?"))
                docs += len(parts["ids"][-1])
        if docs == 0:
            return
        context, word, own, doc, ids, learned = (np.concatenate(parts.pop(k)) for k in list(parts))
        counted = learned[doc]
        all_of_context = _context_counts(context, counted, unigrams)
        _, place = np.unique(combine(context, word.astype(np.uint64)), return_inverse=True)
        follows = np.bincount(place, weights=counted)[place] / np.maximum(all_of_context, 1)
        del place
        mix = weights[_frequency(all_of_context)]
        occurs = unigrams.counts_of(word, own) / np.float32(max(n, 1))
        logs = np.log10(mix[:, 0] * follows + mix[:, 1] * occurs + mix[:, 2] / unigrams.all_words)
        # Each word is the context of one token, and the start stands in for the end: as many
        # training texts begin as end.
        found, place = np.unique(ids, return_inverse=True)
        place = place[doc]
        total = lambda values: np.bincount(place, weights=values, minlength=len(found))
        yield pack_rows(
            bucket_of(combine(found.view(np.uint64), np.full(len(found), 1, np.uint64)), buckets), doc_id=found,
            n_tokens=total(None).astype(np.uint32), n_known=total(all_of_context > 0).astype(np.uint32),
            base=total(log_base(all_of_context)), score=total(logs).astype(np.float32),
        )

    def add(batches):
        kinds = {"doc_id": "i8", "n_tokens": "u4", "n_known": "u4", "base": "f8", "score": "f4"}
        ids, *values = unpack_rows(batches, **kinds)
        found, place = np.unique(ids, return_inverse=True)
        sums = [np.bincount(place, weights=x, minlength=len(found)) for x in values]
        names = pa.array(found, mask=found == _NO_ID)
        yield pa.RecordBatch.from_pydict({
            "doc_id": names, "held_out": pa.array(held_out(names.to_pylist())),
            "n_tokens": pa.array(sums[0].astype(np.int64)), "n_known": pa.array(sums[1].astype(np.int64)),
            "train_tokens": pa.array(np.full(len(found), n, dtype=np.int64)), "base_score": sums[2], "score": sums[3],
        })

    unlisted = rows.mapInArrow(
        deal_unlisted, "bucket int, context binary, word binary, id binary, learned binary"
    ).repartitionById(buckets, "bucket")
    dealt = rows.mapInArrow(deal, _PAIRS + ", doc binary, ids binary, learned binary").union(
        unlisted.mapInArrow(count_unlisted, _PAIRS + ", doc binary, ids binary, learned binary")
    ).repartitionById(buckets, "bucket")
    scored = dealt.mapInArrow(score, "bucket int, doc_id binary, n_tokens binary, n_known binary, base binary, score binary")
    return scored.repartitionById(buckets, "bucket").mapInArrow(
        add, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def corpus_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of every document in the corpus."""
    return score_texts(spark.read.parquet(f"{base_dir}/documents.parquet"))
