"""Alignment of two tokenizers' tokens over the same texts.

Each side's tokens cover ranges of the text's bytes.  Every token's start is looked up
on the other side, as-of and keyed by document: the token that starts last at or before
it covers it.  Done in both directions, this finds every pair of overlapping tokens,
since of two such tokens one starts inside the other.  Where both end at the same
byte, the text can be cut for both sides, which gives groups of equal bytes.

Side A is a byte-level BPE (``tokenizers`` file), side B a ``sentencepiece`` model.
Both read a text with a space before it.  Neither may have tokens with a
space after something else, so each distinct space-led piece of a text is encoded once.
"""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dealscope.llm.words import encode_pieces, in_parts, ranges, single_spaced
from dealscope.session import work_path

TEXT_BYTES = 1 << 20


class ByteTokens:
    """Ids of a byte-level BPE; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        # Printable Latin-1 characters stand for their own bytes, characters from 256 on for the others in order.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        names = {i: name for name, i in self.model.get_vocab().items()}
        spelled = lambda name: bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
        self.spelling = pa.array([spelled(names.get(i, "")) for i in range(max(names) + 1)], pa.binary())

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return [x.ids for x in self.model.encode_batch_fast([" " + p for p in pieces], add_special_tokens=False)]


class PieceTokens:
    """Ids of a sentencepiece model, which itself puts a space before a text."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        spelled = lambda i, piece: bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
        self.spelling = pa.array([spelled(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())], pa.binary())

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return self.model.encode(pieces, num_threads=1)


@functools.lru_cache(maxsize=4)
def _loaded(kind: type, path: str):
    # Other tasks use the other cores.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return kind(path)


@dataclass
class Tokens:
    """Tokens of a batch: the document and id of each, and where its bytes start and end in the whole batch."""

    doc: np.ndarray
    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray


def tokenize_both(texts: pa.Array, sides: list) -> list[Tokens]:
    """Tokens of every text whose tokens spell it on both sides; other texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    plain, filled = single_spaced(texts), pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    lists = pc.split_pattern(texts, " ")
    pieces, counts = lists.flatten(), np.diff(lists.offsets.to_numpy())
    # Other texts are one piece.
    doc = np.concatenate([np.repeat(np.arange(len(texts)), np.where(plain & filled, counts, 0)), np.flatnonzero(~plain & filled)])
    place = np.concatenate([np.flatnonzero(np.repeat(plain & filled, counts)), len(pieces) + np.flatnonzero(~plain & filled)])
    order = np.argsort(doc, kind="stable")
    doc, coded = doc[order], pa.concat_arrays([pieces, texts]).take(pa.array(place[order])).dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary
    expected = pc.binary_join_element_wise(" ", distinct, "").cast(pa.binary())
    sound, known = np.ones(len(distinct), dtype=bool), []
    for side in sides:
        ids, lengths = encode_pieces(side.encode, distinct)
        ids = ids.astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        spelled = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), side.spelling.take(pa.array(ids))), b"")
        sound &= pc.equal(spelled, expected).to_numpy(zero_copy_only=False)
        known.append((ids, offsets[:-1], lengths))
    broken = np.bincount(doc[~sound[codes]], minlength=len(texts)) > 0
    doc, codes = doc[~broken[doc]], codes[~broken[doc]]
    out = []
    for side, (ids, begins, lengths) in zip(sides, known):
        own = ids[ranges(begins[codes], lengths[codes])]
        end = np.cumsum(pc.binary_length(side.spelling).to_numpy()[own], dtype=np.int64)
        out.append(Tokens(np.repeat(doc, lengths[codes]), own, np.concatenate([[0], end[:-1]])[: len(end)], end))
    return out


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens that share bytes of a document.

    Each document has a range of positions of its own, at whose start both sides have a
    token, so the position is the document's key as well: no lookup leaves its document.
    """
    frame = lambda side, name: pd.DataFrame({"start": side.start, name: np.arange(len(side.ids))})
    left, right = frame(a, "a"), frame(b, "b")
    covered = pd.merge_asof(left, right, on="start")
    covering = pd.merge_asof(right, left, on="start")
    # Tokens with the same start were found from both directions.
    later = a.start[covering["a"]] < b.start
    return np.concatenate([covered["a"], covering["a"][later]]), np.concatenate([covered["b"], covering["b"][later]])


def _names(count: int) -> pa.Array:
    """Decimal ids followed by a comma, a bar, a semicolon or nothing."""
    return pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(count)])


def _spell_groups(a: Tokens, b: Tokens, ends_a: np.ndarray, ends_b: np.ndarray, texts: int, names: pa.Array) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3`` for each text; ``ends_a`` and ``ends_b`` mark the tokens that end a group."""
    group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    through_a, through_b = np.flatnonzero(ends_a) + 1, np.flatnonzero(ends_b) + 1
    place_a = np.arange(len(a.ids)) + np.concatenate([[0], through_b])[group_a]
    place_b = np.arange(len(b.ids)) + through_a[group_b]
    last = np.ones(len(b.ids), dtype=bool)
    last[:-1] = b.doc[1:] != b.doc[:-1]
    parts = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
    count = len(names) // 4
    parts[place_a] = a.ids + count * ends_a
    parts[place_b] = b.ids + count * np.where(last, 3, 2 * ends_b)
    sizes = np.bincount(a.doc, minlength=texts) + np.bincount(b.doc, minlength=texts)
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, names.take(pa.array(parts))), "")


_ALIGNED = "doc_id long, n_a long, n_b long, n_overlaps long, n_groups long, groups string, links array<struct<a: int, b: int>>"


def align_tokens(
    documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The alignment of every row's tokens.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_overlaps`` (pairs of
    tokens that share bytes), ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``: each group's
    ids on both sides) and ``links`` (ids of the overlapping tokens that end together).

    A text that is null or empty, or whose tokens don't spell it on one of the sides,
    has no tokens.  Null and repeated ids are kept as they are.
    """

    def align(batches):
        sides = [_loaded(ByteTokens, byte_tokenizer), _loaded(PieceTokens, piece_tokenizer)]
        names = _names(max(len(side.spelling) for side in sides))
        for batch in in_parts(batches, TEXT_BYTES):
            n = batch.num_rows
            a, b = tokenize_both(batch.column("text"), sides)
            i, j = overlaps(a, b)
            together = a.end[i] == b.end[j]
            pairs = np.bincount(a.doc[i], minlength=n)
            i, j = i[together], j[together]
            order = np.argsort(i)
            i, j = i[order], j[order]
            ends_a, ends_b = np.zeros(len(a.ids), dtype=bool), np.zeros(len(b.ids), dtype=bool)
            ends_a[i] = ends_b[j] = True
            links = np.bincount(a.doc[i], minlength=n)
            linked = pa.StructArray.from_arrays([pa.array(a.ids[i], pa.int32()), pa.array(b.ids[j], pa.int32())], ["a", "b"])
            offsets = pa.array(np.concatenate([[0], np.cumsum(links)]), pa.int32())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_a": pa.array(np.bincount(a.doc, minlength=n)),
                "n_b": pa.array(np.bincount(b.doc, minlength=n)), "n_overlaps": pa.array(pairs), "n_groups": pa.array(links),
                "groups": _spell_groups(a, b, ends_a, ends_b, n, names), "links": pa.ListArray.from_arrays(offsets, linked),
            })

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(align, _ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, n``: how often each pair of ids is linked.

    Of two linked tokens one ends with the other's bytes, so there are at most as many
    pairs as both vocabularies have bytes, however large the corpus.
    """

    def count(batches):
        for batch in batches:
            pairs = batch.column("links").flatten()
            a, b = (pairs.field(c).to_numpy().astype(np.int64) for c in (0, 1))
            found, n = np.unique_counts(a << np.int64(32) | b)
            yield pa.RecordBatch.from_arrays(
                [pa.array((found >> np.int64(32)).astype(np.int32)), pa.array(found.astype(np.int32)), pa.array(n.astype(np.int64))],
                ["a", "b", "n"],
            )

    counted = aligned.select("links").mapInArrow(count, "a int, b int, n long")
    return counted.groupBy("a", "b").agg(F.sum("n").alias("n"))


def judge_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its links, with ``n_best`` and ``count_sum`` instead.

    ``count_sum`` adds up how often each link's pair of ids is linked in all rows;
    ``n_best`` counts the links whose pair is the most frequent one of its B id, ties included.
    """
    counts = link_counts(aligned).toPandas().sort_values(["a", "b"])
    keys = counts["a"].to_numpy(np.int64) << np.int64(32) | counts["b"].to_numpy(np.int64)
    times = counts["n"].to_numpy(np.int64)
    best = times == counts.groupby("b")["n"].transform("max").to_numpy(np.int64)
    kept = [c for c in aligned.columns if c != "links"]

    def judge(batches):
        for batch in batches:
            links = batch.column("links")
            pairs, offsets = links.flatten(), links.offsets.to_numpy() - links.offsets[0].as_py()
            a, b = (pairs.field(c).to_numpy().astype(np.int64) for c in (0, 1))
            place = np.searchsorted(keys, a << np.int64(32) | b)
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[place], dtype=np.int64)])[offsets])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(total(best)), pa.array(total(times))], [*kept, "n_best", "count_sum"]
            )

    schema = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.mapInArrow(judge, f"{schema}, n_best long, count_sum long")


def corpus_alignment(
    spark: SparkSession, base_dir: str, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None
) -> DataFrame:
    """How the two tokenizers' tokens align in every document of the corpus, with a digest of the groups.

    The tokenizers default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names.  The alignment is written under the
    checkpoint folder, since links are judged by counts over all documents.
    """
    default = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    aligned = align_tokens(
        spark.read.parquet(f"{base_dir}/documents.parquet"),
        byte_tokenizer or default("byte_bpe_50k.json"), piece_tokenizer or default("piece_bpe_32k.model"),
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    path = work_path(spark, "alignment")
    columns = ["doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "n_overlaps"]
    aligned.select(*columns, digest.alias("groups_sha256"), "links").write.parquet(path)
    return judge_links(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps"
    )
