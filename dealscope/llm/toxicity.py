"""Toxicity by class-conditional Kneser-Ney models.

One model spells the words of texts that reviewers marked toxic, the other those of
ordinary texts, character by character.  So an insult is known by its stem, whatever
its ending.  Each class discounts its own counts of a character after the four before
it.  The freed mass goes to shorter contexts, whose counts both classes share: a
spelling that is rare in both says next to nothing.

A text's evidence is the difference of its log-likelihoods under the two models,
divided by its length.  Only words that are far likelier in toxic texts take part,
since no number of ordinary words excuses an insult.  A logistic curve, fitted on
labelled texts that neither model has seen, turns the evidence into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.words import combine, in_parts, ranges, split_words
from dealscope.session import freeze

# Characters in a gram: the one predicted and those before it in its word.
ORDER = 5
DISCOUNT = 0.75
# A gram seen less often, both classes together, counts as unseen.
LEAST_SEEN = 2
# A word counts by how far the logarithm of its likelihood ratio exceeds this.
MARGIN = 2.0
# Texts are taken to be so many ordinary words longer: a few words prove little.
EXTRA_WORDS = 10
# Marks of a word's start and end; an empty place before the start is 0.
START, END = 1, 2
CHARACTERS = 2000


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: one in five, by the checksum of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word offsets of each text, the number of each word, and the distinct words: lower-case runs of letters and digits."""
    plain = pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.string()), r"[^\p{L}\p{N}]+", " ")
    offsets, words = split_words(pc.utf8_lower(plain))
    coded = words.dictionary_encode()
    return offsets, coded.indices.to_numpy(), coded.dictionary


def word_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word number and gram of every character and word end; a gram has ``ORDER`` code points."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths + 2) - (lengths + 2)
    spelled = np.full(int((lengths + 2).sum()), END, dtype=np.uint32)
    spelled[starts] = START
    spelled[ranges(starts + 1, lengths)] = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    at, place = ranges(starts + 1, lengths + 1), ranges(np.ones_like(lengths), lengths + 1)
    grams = np.zeros((len(at), ORDER), dtype=np.uint32)
    for back in range(ORDER):
        inside = place >= back
        grams[inside, ORDER - 1 - back] = spelled[at[inside] - back]
    return np.repeat(np.arange(len(lengths)), lengths + 1), grams


def _code(columns: np.ndarray) -> np.ndarray:
    code = np.zeros(len(columns), dtype=np.uint64)
    for column in columns.T:
        code = combine(code, column.astype(np.uint64))
    return code


def _shared_chances(grams: np.ndarray) -> np.ndarray:
    """Chance of each gram's last character after ever longer contexts, by continuation counts."""
    chance = np.full(len(grams), 1 / CHARACTERS)
    for size in range(1, ORDER):
        _, one = np.unique(_code(grams[:, -size - 1:]), return_index=True)
        _, first, place, preceded = np.unique(
            _code(grams[one, -size:]), return_index=True, return_inverse=True, return_counts=True
        )
        _, context = np.unique(_code(grams[one[first], -size:-1]), return_inverse=True)
        total, followers = np.bincount(context, weights=preceded)[context], np.bincount(context)[context]
        own, handed = (preceded - DISCOUNT) / total, DISCOUNT * followers / total
        known, back = np.unique(_code(grams[:, -size:]), return_inverse=True)
        order = np.argsort(_code(grams[one[first], -size:]))
        chance = own[order][back] + handed[order][back] * chance
    return chance


@dataclass
class Spelling:
    """log(toxic / ordinary) of grams, and of contexts followed by anything else; codes are sorted."""

    grams: np.ndarray
    gram_ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray

    @classmethod
    def fit(cls, grams: np.ndarray, counts: np.ndarray) -> Spelling:
        """From distinct grams and their counts in ordinary and toxic texts (two rows)."""
        shared, context = _shared_chances(grams), _code(grams[:, :-1])
        contexts, place = np.unique(context, return_inverse=True)
        chances, handed = [], []
        for seen in counts:
            total = np.bincount(place, weights=seen, minlength=len(contexts))
            followers = np.bincount(place, weights=seen > 0, minlength=len(contexts))
            handed.append(np.where(total > 0, DISCOUNT * followers / np.maximum(total, 1), 1.0))
            chances.append(np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1)[place] + handed[-1][place] * shared)
        codes = combine(context, grams[:, -1].astype(np.uint64))
        order = np.argsort(codes)
        ratio = lambda ordinary, toxic: (np.log(toxic) - np.log(ordinary)).astype(np.float32)
        return cls(codes[order], ratio(*chances)[order], contexts, ratio(*handed))

    def word_ratios(self, words: pa.Array) -> np.ndarray:
        """log(toxic / ordinary) of each word."""
        word, grams = word_grams(words)
        context = _code(grams[:, :-1])
        ratios = np.zeros(len(word))
        for keys, values, wanted in (
            (self.contexts, self.context_ratios, context),
            (self.grams, self.gram_ratios, combine(context, grams[:, -1].astype(np.uint64))),
        ):
            if len(keys):
                place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                ratios = np.where(keys[place] == wanted, values[place], ratios)
        return np.bincount(word, weights=ratios, minlength=len(words))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Length-normalised difference of the log-likelihoods of each text; 0 without words."""
        offsets, numbers, words = _distinct_words(texts)
        total = np.concatenate([[0.0], np.cumsum(np.maximum(self.word_ratios(words) - MARGIN, 0)[numbers])])
        return (total[offsets[1:]] - total[offsets[:-1]]) / (np.diff(offsets) + EXTRA_WORDS)


def fit_spelling(texts: DataFrame) -> Spelling:
    """Fit both models on ``text, toxic``.

    The driver receives the distinct grams, so ``texts`` should be a sample of bounded size.
    """

    def count(batches):
        for batch in in_parts(batches):
            offsets, numbers, words = _distinct_words(batch.column("text"))
            toxic = np.repeat(batch.column("toxic").to_numpy(), np.diff(offsets))
            word, grams = word_grams(words)
            _, first, place = np.unique(_code(grams), return_index=True, return_inverse=True)
            sums = [
                np.bincount(place, weights=np.bincount(numbers[toxic == c], minlength=len(words))[word], minlength=len(first))
                for c in (0, 1)
            ]
            yield pa.RecordBatch.from_pydict({
                "gram": pa.array([g.tobytes() for g in grams[first]], pa.binary()),
                "ordinary": pa.array(sums[0].astype(np.int64)), "toxic": pa.array(sums[1].astype(np.int64)),
            })

    counted = texts.mapInArrow(count, "gram binary, ordinary long, toxic long").groupBy("gram").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )
    known = counted.filter(F.col("ordinary") + F.col("toxic") >= LEAST_SEEN).toPandas()
    grams = np.frombuffer(b"".join(map(bytes, known["gram"])), np.uint32).reshape(-1, ORDER)
    return Spelling.fit(grams, known[["ordinary", "toxic"]].to_numpy(float).T)


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray, rounds: int = 60) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton's method with a slight pull of both towards 0."""
    spread = float(evidence.std()) if len(evidence) else 0.0
    spread = spread or 1.0
    inputs = np.column_stack([evidence / spread, np.ones(len(evidence))])
    answer = np.zeros(2)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ answer, -30, 30)))
        slope = inputs.T @ (weight * (toxic - chance)) - 0.1 * answer
        bend = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2)
        step = np.clip(np.linalg.solve(bend, slope), -2, 2)
        answer = answer + step
        if np.abs(step).max() < 1e-9:
            break
    return float(answer[0] / spread), float(answer[1])


def score_toxicity(
    documents: DataFrame, labels: DataFrame, most_labels: int = 5_000, id_col: str = "doc_id", text_col: str = "text",
    seed: int = 41,
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row; ``score`` is the probability of being toxic.

    ``labels`` has ``doc_id, toxic``.  The models learn from at most ``most_labels``
    labelled documents of each class, chosen by a hash of the id; one in five of them
    is kept for the curve.  Labels of held-out documents are never used.  An id with
    several labels is toxic if any of them says so; null ids have no label.

    A null or empty text has no evidence, so it gets the curve's value at 0.  If only
    one class has labels, every text gets that class's score, and 0 without any labels.
    Rows that repeat an id are scored apart.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    named = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    known = named.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter(~held_out(F.col("doc_id")))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64(F.lit(seed), "doc_id")
    chosen = [known.filter(F.col("toxic") == c).orderBy(order, "doc_id").limit(most_labels) for c in (0, 1)]
    for_curve = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(5)) == 0
    sample = chosen[0].union(chosen[1]).withColumn("for_curve", for_curve)
    texts = freeze(rows.join(F.broadcast(sample), "doc_id"))
    slope, intercept, models = 0.0, 0.0, None
    if len(counts) == 2:
        models = fit_spelling(texts.filter("not for_curve"))

        def judge(batches):
            for batch in in_parts(batches):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic"), pa.array(models.evidence(batch.column("text")))], ["toxic", "evidence"]
                )

        judged = texts.filter("for_curve").mapInArrow(judge, "toxic int, evidence double").toPandas()
        toxic = judged["toxic"].to_numpy(np.int64)
        # Classes count as they occur among all labels, not as they were sampled.
        weight = np.array([counts[c] / min(counts[c], most_labels) for c in (0, 1)])[toxic]
        slope, intercept = fit_curve(judged["evidence"].to_numpy(float), toxic, weight)

    def score(batches):
        for batch in in_parts(batches):
            if models is None:
                chance = np.full(batch.num_rows, float(1 in counts))
            else:
                evidence = models.evidence(batch.column("text"))
                chance = 1 / (1 + np.exp(-np.clip(slope * evidence + intercept, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], ["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability of being toxic, for every document in the corpus."""
    read = lambda table: spark.read.parquet(f"{base_dir}/{table}.parquet")
    return score_toxicity(read("documents"), read("labels"))
