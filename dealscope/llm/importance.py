"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are fitted: one on documents that
reviewers labelled good and harmless (the target), one on the whole corpus (raw
text).  A document's weight is the ratio of its probabilities under the two.
The sample is drawn without replacement in proportion to the weights: add Gumbel
noise to each log weight and keep the ``k`` largest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.words import combine, hash_words, in_parts, split_words
from dealscope.operators.ordering import global_rank
from dealscope.session import freeze

BITS = 18
SLICES = 32
# Pseudo-counts for words and for word pairs; pairs are rarer, so they need more proof.
SMOOTHING = (3.0, 30.0)


def _cells(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Word offsets, and for words and pairs the hash cell at each word (a text's last word pairs with nothing)."""
    offsets, words = split_words(texts)
    codes = hash_words(words)
    pairs = combine(codes, np.append(codes[1:], np.uint64(0))[: len(codes)])
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    pairs[ends] = codes[ends]
    return offsets, [(c >> np.uint64(64 - BITS)).astype(np.int64) for c in (codes, pairs)]


def log_ratios(documents: DataFrame, target_ids: np.ndarray) -> np.ndarray:
    """log(target / raw) of each cell, one row for words and one for pairs.

    Every document counts towards the raw model.  The driver receives the summed
    table, whose size is fixed by ``BITS``.
    """
    target_ids = np.sort(target_ids)

    def count(batches):
        counts = np.zeros((2, 2, 1 << BITS), dtype=np.int64)
        for batch in in_parts(batches):
            offsets, cells = _cells(batch.column("text"))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            wanted = np.repeat(np.isin(ids, target_ids), np.diff(offsets))
            for order, cell in enumerate(cells):
                counts[order, 0] += np.bincount(cell, minlength=1 << BITS)
                counts[order, 1] += np.bincount(cell[wanted], minlength=1 << BITS)
        parts = np.split(counts.reshape(4, -1), SLICES, axis=1)
        yield pa.RecordBatch.from_pydict({"slice": list(range(SLICES)), "counts": [p.tobytes() for p in parts]})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                sums[number] = sums.get(number, 0) + np.frombuffer(counts, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
            ["slice", "counts"],
        )

    schema = "slice long, counts binary"
    counted = documents.mapInArrow(count, schema).repartitionById(SLICES, F.col("slice").cast("int")).mapInArrow(add, schema)
    parts = {row["slice"]: np.frombuffer(row["counts"], dtype=np.int64).reshape(4, -1) for row in counted.collect()}
    if not parts:
        return np.zeros((2, 1 << BITS))
    counts = np.concatenate([parts[i] for i in range(SLICES)], axis=1).reshape(2, 2, -1).astype(float)
    ratios = []
    for (raw, target), smoothing in zip(counts, SMOOTHING):
        expected = raw * (target.sum() / max(raw.sum(), 1.0))
        ratios.append(np.log((target + smoothing) / (expected + smoothing)))
    return np.array(ratios)


def importance_weights(documents: DataFrame, ratios: np.ndarray, words_each: float) -> DataFrame:
    """``doc_id`` and ``log_weight``, the log ratio of a text scaled as if it had ``words_each`` words.

    Without that scaling, length would decide.  ``words_each`` is also the sample's
    temperature: the fewer words, the more the noise of the draw counts beside the weight.
    A text without words weighs as much as
    strong evidence against it would: its log weight is minus ``words_each``.
    """
    ratios = ratios.astype(np.float32)

    def weigh(batches):
        for batch in in_parts(batches):
            offsets, cells = _cells(batch.column("text"))
            total = np.concatenate([[0.0], np.cumsum(sum(r[c] for r, c in zip(ratios, cells)), dtype=np.float64)])
            lengths = np.diff(offsets)
            mean = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(lengths, 1)
            weights = np.where(lengths > 0, mean, -1.0) * words_each
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights)], ["doc_id", "log_weight"])

    return documents.mapInArrow(weigh, "doc_id long, log_weight double")


def resample(
    documents: DataFrame,
    labels: DataFrame,
    keep_target: float = 0.97,
    most_labels: int = 20_000,
    words_each: float = 50.0,
    seed: int = 29,
) -> DataFrame:
    """The sampled documents: ``doc_id, log_weight, gumbel_key``.

    ``labels`` has ``doc_id, quality, toxic``; the target is quality 1 and toxic 0, of
    which at most ``most_labels`` documents, chosen by hash, are used.  One in five of
    them is kept out of the model and sets the sample's size: as many documents are
    drawn as weigh no less than the share ``keep_target`` of those do.  Without any labelled target every weight is 0, and
    all documents are kept.  ``seed`` decides the draw alone, mostly that of
    documents about as good as the worst accepted ones.  Null ids can't carry a label; rows
    that repeat an id are weighed apart and share their noise.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    target = (
        labels.filter("quality = 1 and toxic = 0 and doc_id is not null")
        .select(F.col("doc_id").cast("long")).distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    )
    ids = np.array([r[0] for r in target.collect()], dtype=np.int64)
    held_out = [(int(i),) for i in ids[::5]]
    fitted = ids[np.arange(len(ids)) % 5 > 0]
    weighed = freeze(importance_weights(rows, log_ratios(rows, fitted), words_each))
    if len(fitted) == 0:
        return weighed.withColumn("gumbel_key", F.col("log_weight"))
    known = weighed.join(F.broadcast(documents.sparkSession.createDataFrame(held_out, "doc_id long")), "doc_id")
    least = known.agg(F.percentile_approx("log_weight", F.lit(1 - keep_target), F.lit(10_000))).first()[0]
    if least is None:
        return weighed.withColumn("gumbel_key", F.col("log_weight"))
    # A uniform number in (0, 1) from 52 bits of a hash.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12).cast("double") + 0.5) / float(1 << 52)
    keyed = weighed.withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(uniform)))
    k = weighed.filter(F.col("log_weight") >= least).count()
    return global_rank(keyed, [F.col("gumbel_key").desc(), F.col("doc_id")]).filter(F.col("rank") < k).drop("rank")


def quality_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that importance resampling keeps, with their weights."""
    read = lambda table: spark.read.parquet(f"{base_dir}/{table}.parquet")
    return resample(read("documents"), read("labels"))
