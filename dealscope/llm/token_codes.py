"""Token ids in directly addressable codes.

An id is cut into 8-bit chunks.  Level 0 holds the lowest chunk of every token;
a bitmap says which tokens go on, and the next level holds the next chunk of
those alone.  Small ids take one byte, and any single token can still be read:
its place in the next level is the number of set bits before it, which the rank
directory gives up to the last 512 bits.

A token file is Parquet.  Each row is a block of whole documents with these
columns: ``range_no`` and ``first_token`` (the blocks' order, and the ids before it
in the range), ``doc_ids``, ``doc_lengths``, ``n_tokens``, and ``chunks``, ``more`` and ``ranks``, which hold
one binary value for each level: the chunks, the continuation bitmap (bit i of
the stream is bit i % 8 of byte i // 8) and the rank directory (unsigned 32-bit
counts of set bits before every 512th).
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dealscope.llm.key_order import in_key_order
from dealscope.llm.words import encode_pieces, in_parts, single_spaced
from dealscope.session import work_path

RANK_BITS = 512
BLOCK_TOKENS = 1 << 20
TEXT_BYTES = 8 << 20
# Words that are encoded as one text.
WORDS_AT_ONCE = 256
BLOCK_SCHEMA = (
    "range_no int, first_token bigint, doc_ids array<bigint>, doc_lengths array<bigint>, n_tokens bigint, "
    "chunks array<binary>, more array<binary>, ranks array<binary>"
)


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bitmap and rank directory of each level."""
    chunks, more, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        chunks.append((rest & 255).astype(np.uint8).tobytes())
        rest = rest >> 8
        goes_on = rest > 0
        more.append(np.packbits(goes_on, bitorder="little").tobytes())
        ranks.append(np.concatenate([[0], np.cumsum(goes_on)])[: len(rest) + 1 : RANK_BITS].astype("<u4").tobytes())
        rest = rest[goes_on]
        if len(rest) == 0:
            return chunks, more, ranks


def unpack(chunks: list[bytes], more: list[bytes]) -> np.ndarray:
    """All ids of a block."""
    ids = np.frombuffer(chunks[0], dtype=np.uint8).astype(np.uint32)
    at = np.arange(len(ids))
    for level in range(1, len(chunks)):
        goes_on = np.unpackbits(np.frombuffer(more[level - 1], dtype=np.uint8), count=len(at), bitorder="little")
        at = at[goes_on.astype(bool)]
        ids[at] |= np.frombuffer(chunks[level], dtype=np.uint8).astype(np.uint32) << np.uint32(8 * level)
    return ids


def token_at(chunks: list[bytes], more: list[bytes], ranks: list[bytes], i: int) -> int:
    """The id of token ``i`` of a block, reading one chunk and at most 64 bitmap bytes a level."""
    value = 0
    for level, chunk in enumerate(chunks):
        value |= chunk[i] << (8 * level)
        if not more[level][i >> 3] >> (i & 7) & 1:
            break
        block = i // RANK_BITS
        known = int.from_bytes(ranks[level][4 * block:4 * block + 4], "little")
        bits = int.from_bytes(more[level][block * RANK_BITS // 8:(i >> 3) + 1], "little")
        i = known + (bits & ((1 << (i - block * RANK_BITS)) - 1)).bit_count()
    return value


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    # Other tasks use the other cores.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


@functools.lru_cache(maxsize=2)
def begins_with_space(tokenizer: Tokenizer) -> np.ndarray:
    """For each id, whether its token's bytes begin with a space, which byte-level BPE spells as ``Ġ``."""
    vocabulary = tokenizer.get_vocab()
    spaced = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
    spaced[[i for name, i in vocabulary.items() if name.startswith("Ġ")]] = True
    return spaced


def _encode_words(
    encode: Callable[[list[str]], list[list[int]]], words: pa.Array, spaced_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """:func:`encode_pieces` for words that have a space before them and no other white space.

    A call's cost for each text exceeds that for a word, so many words are encoded as one text;
    the tokens that begin with a space tell them apart.
    """
    cuts = np.append(np.arange(0, len(words), WORDS_AT_ONCE), len(words))
    ids, _ = encode_pieces(encode, pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), words), ""))
    return ids, np.diff(np.flatnonzero(spaced_ids[ids]), append=len(ids))


def encode_texts(tokenizer: Tokenizer, texts: pa.Array, spaced_ids: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a batch of texts and their n + 1 offsets, for byte-level BPE with space-led words.

    Such a tokenizer never joins what stands before a single space with the space and
    what follows it.  So each distinct space-led piece of the batch is encoded once,
    which gives the ids of the whole text.  Texts in which spaces lead, trail or follow
    white space are encoded as they are.

    With ``spaced_ids`` (:func:`begins_with_space`) many words go through the tokenizer at once.
    """
    encode = lambda pieces: [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
    texts = pc.fill_null(texts, "").cast(pa.string())
    lists = pc.split_pattern(texts, " ")
    pieces, starts = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    plain = single_spaced(texts)
    coded = pieces.dictionary_encode()
    led = np.ones(len(pieces), dtype=bool)
    led[starts[:-1]] = False
    led &= np.repeat(plain, np.diff(starts))
    codes = coded.indices.to_numpy()
    used = np.flatnonzero(np.bincount(codes[led], minlength=len(coded.dictionary)))
    # Sources: the led pieces' ids, words first, then a first piece or a whole text for each document.
    mixed = np.ones(len(used), dtype=bool)
    if spaced_ids is not None:
        white = pc.match_substring_regex(coded.dictionary.take(pa.array(used)), r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]")
        mixed = white.to_numpy(zero_copy_only=False)
    used = np.concatenate([used[~mixed], used[mixed]])
    firsts = pc.if_else(pa.array(plain), pieces.take(pa.array(starts[:-1])), texts)
    spaced = pc.binary_join_element_wise(" ", coded.dictionary.take(pa.array(used)), "")
    words = len(used) - int(mixed.sum())
    parts = [encode_pieces(encode, pa.concat_arrays([spaced[words:], firsts]))]
    if words:
        parts.insert(0, _encode_words(encode, spaced[:words], spaced_ids))
    known, lengths = map(np.concatenate, zip(*parts))
    place = np.zeros(len(coded.dictionary), dtype=np.int32)
    place[used] = np.arange(len(used))
    source = place[codes]
    source[starts[:-1]] = len(used) + np.arange(len(texts))
    kept = led
    kept[starts[:-1]] = True
    source = source[kept]
    per_piece = np.zeros(len(pieces) + 1, dtype=np.int64)
    per_piece[1:][kept] = lengths[source]
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int64())
    ids = pa.LargeListArray.from_arrays(offsets, pa.array(known)).take(pa.array(source)).flatten()
    return ids.to_numpy(), np.cumsum(per_piece)[starts]


def write_tokens(
    documents: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, add ``end_id`` to each, and write the ids in ascending id order.

    A null or empty text gives the end id alone.  Null document ids come first; rows
    that repeat an id are all kept.  An empty table gives an empty file.
    """

    def blocks(batches):
        model, before = _tokenizer(tokenizer), 0
        for batch in in_parts(batches, TEXT_BYTES):
            ids, offsets = encode_texts(model, batch.column("text"), begins_with_space(model))
            with_end = np.insert(ids, offsets[1:], np.uint32(end_id))
            offsets = offsets + np.arange(len(offsets))
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_TOKENS, "right")) - 1)
                levels = pack(with_end[offsets[first]:offsets[last]])
                row = {
                    "range_no": batch.column("range_no")[first].as_py(),
                    "first_token": before,
                    "doc_ids": batch.column("doc_id")[first:last].to_pylist(),
                    "doc_lengths": np.diff(offsets[first:last + 1]).tolist(),
                    "n_tokens": int(offsets[last] - offsets[first]),
                } | dict(zip(("chunks", "more", "ranks"), levels))
                yield pa.RecordBatch.from_pylist([row], schema=_BLOCK_ARROW)
                first, before = last, before + row["n_tokens"]

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    in_key_order(rows, "doc_id").mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


_BLOCK_ARROW = pa.schema(
    [("range_no", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
    + [("doc_lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64())]
    + [(name, pa.list_(pa.binary())) for name in ("chunks", "more", "ranks")]
)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is over the ids
    as little-endian unsigned 32-bit integers.
    """

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["chunks"], row["more"]).astype("<u4")
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts + row["before"], pa.int64()),
                    "n_tokens": pa.array(row["doc_lengths"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                })

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One total for each range reaches the driver; it numbers the tokens over the whole file.
    totals = sorted(map(tuple, blocks.groupBy("range_no").agg(F.sum("n_tokens")).collect()))
    starts, running = {}, 0
    for number, count in totals:
        starts[number], running = running, running + count
    offsets = F.array(*[F.lit(starts.get(i, 0)).cast("long") for i in range(max(starts, default=0) + 1)])
    placed = blocks.withColumn("before", F.element_at(offsets, F.col("range_no") + 1) + F.col("first_token"))
    return placed.select("before", "doc_ids", "doc_lengths", "chunks", "more").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def corpus_tokens(spark: SparkSession, base_dir: str, tokenizer: str | None = None, output: str | None = None) -> DataFrame:
    """Write the corpus as a token file and report every document as read back from it.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names; ``output`` to a new folder under the checkpoint
    folder.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    output = output or work_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), output, tokenizer)
    return read_tokens(spark, output).select("doc_id", "start", "n_tokens", "ids_crc32")
