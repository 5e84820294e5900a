"""Spelling variants of a corpus's words, by composing finite-state machines.

A minimised acceptor knows the vocabulary: paths from its initial states spell the
words, and endings that words have in common are stored once.  Composed with a transducer that makes exactly one
edit, and with the same acceptor again, it accepts the pairs of words that are one
inserted, deleted or replaced character apart.

Two such words share the first half of the longer one's characters, or its last half.
So the vocabulary is dealt by half words: each half is an initial state of its own,
and its accepted pairs are listed in one task.  Last halves are read backwards.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.words import combine, in_parts, ranges, split_words
from dealscope.session import freeze

# Initial states are worked off in groups of about so many words.
WORDS_AT_ONCE = 1 << 16


def _spoilt(word: str, checksum: int) -> str:
    at = checksum % len(word)
    return word[:at] + word[at + 1:]


def count_words(documents: DataFrame, least_length: int = 5, least_seen: int = 3, spoil_every: int = 97) -> DataFrame:
    """``word, n``: Latin-letter runs with A-Z in lower case, and how often they occur.

    To have known misspellings, one in ``spoil_every`` words of a document loses a
    character: those whose checksum of ``<doc_id>:<word>`` that number divides.  A null
    id is written as nothing.  Words shorter than ``least_length`` characters, or seen
    less than ``least_seen`` times, are left out.
    """

    def count(batches):
        for batch in in_parts(batches):
            plain = pc.replace_substring_regex(pc.fill_null(batch.column("text"), "").cast(pa.string()), "[^A-Za-zÀ-ÿ]+", " ")
            offsets, words = split_words(plain)
            coded = words.dictionary_encode()
            codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
            spelled = [w.encode() for w in distinct]
            ids = ["" if i is None else i for i in batch.column("doc_id").to_pylist()]
            before = np.repeat(np.array([zlib.crc32(f"{i}:".encode()) for i in ids], dtype=np.int64), np.diff(offsets))
            sums = np.fromiter(map(zlib.crc32, map(spelled.__getitem__, codes.tolist()), before.tolist()), np.int64, len(codes))
            hit = sums % spoil_every == 0
            counts = np.bincount(codes[~hit], minlength=len(distinct))
            changed = [_spoilt(distinct[c], s) for c, s in zip(codes[hit].tolist(), sums[hit].tolist())]
            found = pa.concat_arrays([coded.dictionary.cast(pa.string()), pa.array(changed, pa.string())])
            n = np.concatenate([counts, np.ones(len(changed), dtype=np.int64)])
            kept = (n > 0) & (pc.utf8_length(found).to_numpy() >= least_length)
            yield pa.RecordBatch.from_arrays([found.filter(pa.array(kept)), pa.array(n[kept])], ["word", "n"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_seen)


@dataclass
class Acceptor:
    """A minimal acyclic acceptor of sorted words that begin in several initial states.

    A path is named by the first word that runs through it (``path_word``) and leads to
    ``path_state``.  Arcs are sorted by state and character; ``arc_skip`` counts the
    words of the state that come before those of the arc.
    """

    path_word: np.ndarray
    path_state: np.ndarray
    final: np.ndarray
    arc_from: np.ndarray
    arc_char: np.ndarray
    arc_to: np.ndarray
    arc_skip: np.ndarray

    @classmethod
    def build(cls, initial: np.ndarray, letters: np.ndarray, lengths: np.ndarray) -> Acceptor:
        """From distinct words sorted by initial state and characters; ``letters`` holds them one after the other."""
        begins = np.cumsum(lengths) - lengths
        rows = np.arange(len(initial))
        fresh = np.concatenate([[True], initial[1:] != initial[:-1]])
        levels, node = [], np.cumsum(fresh) - 1
        parent, char = np.full(int(fresh.sum()), -1), np.zeros(int(fresh.sum()), dtype=np.int64)
        depth = 0
        while len(rows):
            ends = lengths[rows] == depth
            final = np.zeros(len(parent), dtype=bool)
            final[node[ends]] = True
            levels.append((rows[fresh], final, parent, char))
            rows, node = rows[~ends], node[~ends]
            spelled = letters[begins[rows] + depth].astype(np.int64)
            fresh = np.ones(len(rows), dtype=bool)
            fresh[1:] = (node[1:] != node[:-1]) | (spelled[1:] != spelled[:-1])
            parent, char, node, depth = node[fresh], spelled[fresh], np.cumsum(fresh) - 1, depth + 1
        # What can follow a path decides its state: equal codes, from the last characters up, are one state.
        codes: list[np.ndarray] = []
        sums = np.zeros(0, dtype=np.uint64)
        parents = np.zeros(0, dtype=np.int64)
        for _, final, parent, char in reversed(levels):
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sums)])
            bounds = np.searchsorted(parents, np.arange(len(final) + 1))
            code = combine(total[bounds[1:]] - total[bounds[:-1]], final.astype(np.uint64) + np.uint64(1))
            codes.append(code)
            char = char.astype(np.uint64)
            # Mixed twice, since arcs are added up.
            sums, parents = combine(combine(char, code), char), parent
        first_rows, finals, parents, chars = (np.concatenate(x) for x in zip(*levels))
        sizes = np.array([len(level[0]) for level in levels])
        above = np.concatenate([np.zeros(sizes[0], dtype=np.int64), np.repeat((np.cumsum(sizes) - sizes)[:-1], sizes[1:])])
        _, one, state = np.unique(np.concatenate(codes[::-1]), return_index=True, return_inverse=True)
        arcs = np.flatnonzero(parents >= 0)
        source = parents[arcs] + above[arcs]
        chosen = one[state[source]] == source
        arcs, source = arcs[chosen], source[chosen]
        order = np.lexsort((chars[arcs], state[source]))
        arcs, source = arcs[order], source[order]
        return cls(first_rows, state, finals[one], state[source], chars[arcs], state[arcs], first_rows[arcs] - first_rows[source])


def _distinct(codes: np.ndarray) -> np.ndarray:
    codes = np.sort(codes)
    return codes[np.concatenate([np.ones(min(1, len(codes)), dtype=bool), codes[1:] != codes[:-1]])]


def _arc_bounds(states: np.ndarray, count: int) -> np.ndarray:
    return np.searchsorted(states, np.arange(count + 1))


def one_edit_pairs(words: Acceptor) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of words with one initial state that are one edit apart, each pair once."""
    states = len(words.final)
    bounds = _arc_bounds(words.arc_from, states)
    every = np.arange(len(words.arc_from))
    # The edit: one word reads one character and the other a later one, or none.
    later = bounds[words.arc_from + 1] - every - 1
    left, right = np.repeat(every, later), ranges(every + 1, later)
    edited = np.concatenate([words.arc_from[left], words.arc_from])
    a = np.concatenate([words.arc_to[left], words.arc_from])
    b = np.concatenate([words.arc_to[right], words.arc_to])
    skip_a = np.concatenate([words.arc_skip[left], np.zeros(len(every), dtype=np.int64)])
    skip_b = np.concatenate([words.arc_skip[right], words.arc_skip])
    # After it, both read the same: states of the composed machine are pairs of states.
    char_bits = np.int64(1 << 21)
    arc_key = words.arc_from * char_bits + words.arc_char
    start = a * states + b
    known = fresh = _distinct(start)
    composed = []
    while len(fresh):
        x, y = fresh // states, fresh % states
        count = bounds[x + 1] - bounds[x]
        arc = ranges(bounds[x], count)
        wanted = np.repeat(y, count) * char_bits + words.arc_char[arc]
        other = np.minimum(np.searchsorted(arc_key, wanted), len(arc_key) - 1)
        same = arc_key[other] == wanted
        arc, other = arc[same], other[same]
        to = words.arc_to[arc] * states + words.arc_to[other]
        composed.append((np.repeat(fresh, count)[same], to, words.arc_skip[arc], words.arc_skip[other]))
        to = _distinct(to)
        fresh = to[known[np.minimum(np.searchsorted(known, to), len(known) - 1)] != to]
        known = np.sort(np.concatenate([known, fresh]))
    if not composed:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    source, to, move_a, move_b = (np.concatenate(x) for x in zip(*composed))
    source, to = np.searchsorted(known, source), np.searchsorted(known, to)
    accepts = words.final[known // states] & words.final[known % states]
    # Only states from which both words can end are kept.
    alive = accepts.copy()
    while True:
        reached = source[alive[to] & ~alive[source]]
        if len(reached) == 0:
            break
        alive[reached] = True
    useful = np.flatnonzero(alive[to])
    useful = useful[np.argsort(source[useful], kind="stable")]
    source, to, move_a, move_b = (x[useful] for x in (source, to, move_a, move_b))
    moves = _arc_bounds(source, len(known))
    at = np.searchsorted(known, start)
    keep = alive[at]
    at, edited, skip_a, skip_b = at[keep], edited[keep], skip_a[keep], skip_b[keep]
    found = []
    while len(at):
        ends = accepts[at]
        found.append((edited[ends], skip_a[ends], skip_b[ends]))
        count = moves[at + 1] - moves[at]
        move = ranges(moves[at], count)
        edited, at = np.repeat(edited, count), to[move]
        skip_a, skip_b = np.repeat(skip_a, count) + move_a[move], np.repeat(skip_b, count) + move_b[move]
    edited, skip_a, skip_b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 3
    # Every path to the state in which the edit is made gives a pair of words.
    by_state = np.argsort(words.path_state, kind="stable")
    paths = _arc_bounds(words.path_state[by_state], states)
    count = paths[edited + 1] - paths[edited]
    first = words.path_word[by_state[ranges(paths[edited], count)]]
    a, b = first + np.repeat(skip_a, count), first + np.repeat(skip_b, count)
    # An inserted character next to its like can stand in several places.
    size = np.int64(max(a.max(initial=0), b.max(initial=0)) + 1)
    pairs = _distinct(np.minimum(a, b) * size + np.maximum(a, b))
    return pairs // size, pairs % size


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all words of ``word, n`` that are one edit apart, in both directions."""
    length = F.char_length("word")
    # A word meets those of its own length or one less, and those one longer.
    sized = vocabulary.select("word", "n", F.explode(F.array(length, length + 1)).alias("longest"))
    half = F.floor(F.col("longest") / 2).cast("int")
    first_half = F.substring("word", F.lit(1), half)
    forward = sized.select("word", "n", "longest", F.lit(False).alias("backward"), half.alias("shared"), F.lit(0).cast("long").alias("met"))
    backward = sized.select(
        "word", "n", "longest", F.lit(True).alias("backward"), (F.col("longest") - half).alias("shared"), F.xxhash64(first_half).alias("met")
    )
    read = F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word"))
    rows = forward.union(backward).withColumn("read", read)
    dealt = rows.withColumn("start", F.substring("read", F.lit(1), F.col("shared"))).repartition("longest", "backward", "start")
    ordered = dealt.sortWithinPartitions("longest", "backward", "start", "read")

    def pairs(rows: pa.Table, initial: np.ndarray) -> pa.RecordBatch:
        read, shared = rows["read"].combine_chunks(), rows["shared"].to_numpy().astype(np.int64)
        lengths = pc.utf8_length(read).to_numpy().astype(np.int64)
        letters = np.frombuffer("".join(read.to_pylist()).encode("utf-32-le"), np.uint32)
        rest = lengths - shared
        letters = letters[ranges(np.cumsum(lengths) - rest, rest)]
        a, b = one_edit_pairs(Acceptor.build(initial, letters, rest))
        # Two shorter words meet among words of their own length, and words with one first half met by it.
        met, backward = rows["met"].to_numpy(), rows["backward"].to_numpy()
        kept = (np.maximum(lengths[a], lengths[b]) == rows["longest"].to_numpy()[a]) & ~(backward[a] & (met[a] == met[b]))
        one, other = np.concatenate([a[kept], b[kept]]), np.concatenate([b[kept], a[kept]])
        words = rows["word"].combine_chunks()
        return pa.RecordBatch.from_arrays(
            [words.take(pa.array(one)), words.take(pa.array(other)), rows["n"].combine_chunks().take(pa.array(other))],
            ["word", "near", "near_n"],
        )

    def compose(batches):
        held: list[pa.RecordBatch] = []

        def finish(last: bool):
            nonlocal held
            rows = pa.Table.from_batches(held).combine_chunks()
            fresh = np.zeros(len(rows), dtype=bool)
            fresh[:1] = True
            for name in ("longest", "backward", "start"):
                coded = rows[name].combine_chunks().dictionary_encode().indices.to_numpy()
                fresh[1:] |= coded[1:] != coded[:-1]
            initial = np.cumsum(fresh) - 1
            # The last initial state may have more words to come.
            stop = len(rows) if last else int(np.flatnonzero(fresh)[-1])
            held = rows.slice(stop).to_batches()
            if stop:
                yield pairs(rows.slice(0, stop), initial[:stop])

        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= WORDS_AT_ONCE:
                yield from finish(False)
                size = 0
        if held:
            yield from finish(True)

    return ordered.mapInArrow(compose, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word of ``word, form`` ends up by following forms.

    Every round follows twice as many forms as the one before.
    """
    roots = freeze(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        jumped = freeze(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        roots = jumped.select("word", "root")
        if jumped.filter("further is not null").isEmpty():
            return roots


def group_variants(vocabulary: DataFrame, times: float = 2.0) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of ``word, n``.

    A word's form is the most frequent word one edit away, the first in code-point
    order among equals, if it occurs at least ``times`` as often; else null.  ``root``
    follows forms to the last.  An empty vocabulary gives no rows.
    """
    vocabulary = freeze(vocabulary)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("near"))).alias("best")
    found = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    likely = -F.col("best.order") >= F.col("n") * times
    described = freeze(vocabulary.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.order")).alias("form_n"),
    ))
    roots = _roots(described.filter("form is not null"))
    return described.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def corpus_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of the corpus."""
    return group_variants(count_words(spark.read.parquet(f"{base_dir}/documents.parquet")))
