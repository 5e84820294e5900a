"""Document fingerprints from content-defined chunks.

A gear hash over the last bytes of text decides where a chunk ends, so an edit
moves only the boundaries near it and the chunks after it stay the same.
Boundaries are normalised: below the normal chunk size more hash bits must be
zero than above it, which keeps sizes close together.  A fingerprint is the set of
chunk digests with each chunk's length, and two fingerprints are compared by the
share of their length that they have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.key_order import in_key_order

SMALLEST, NORMAL, LARGEST = 32, 96, 384
# A random 32-bit value for each byte.
GEAR = np.random.Generator(np.random.PCG64(20_011)).integers(0, 1 << 32, 256, dtype=np.uint32)
STRICT, LOOSE = np.uint32(0xFF000000), np.uint32(0xF8000000)
ITEM = np.dtype([("digest", ">u8"), ("length", ">u4")])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash of the 32 bytes up to it: the sum of gear values, each shifted by its age."""
    hashes = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        older = hashes[:-width] << np.uint32(width)
        hashes = hashes.copy()
        hashes[width:] += older
    return hashes


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of ``data`` end; the last end is its length."""
    hashes = gear_hashes(data)
    loose = np.flatnonzero((hashes & LOOSE) == 0)
    strict = (loose[(hashes[loose] & STRICT) == 0] + 1).tolist()
    loose = (loose + 1).tolist()
    strict.append(len(data))
    loose.append(len(data))
    ends, start, i, j = [], 0, 0, 0
    while start < len(data):
        while strict[i] < start + SMALLEST and strict[i] < len(data):
            i += 1
        end = strict[i]
        if end > start + NORMAL:
            while loose[j] < start + NORMAL and loose[j] < len(data):
                j += 1
            end = min(loose[j], start + LARGEST)
        ends.append(end)
        start = end
    return ends


def fingerprint(text: bytes) -> np.ndarray:
    """Digests and total lengths of the distinct chunks, by digest; empty for an empty text."""
    if not text:
        return np.empty(0, dtype=ITEM)
    ends = chunk_ends(np.frombuffer(text, dtype=np.uint8))
    starts = [0, *ends[:-1]]
    digests = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts, ends)], dtype=np.uint64)
    found, place = np.unique(digests, return_inverse=True)
    out = np.empty(len(found), dtype=ITEM)
    out["digest"] = found
    out["length"] = np.bincount(place, weights=np.diff([0, *ends]))
    return out


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """The length of shared chunks as a share of the larger fingerprint; 1 for two empty ones."""
    most = max(int(left["length"].sum()), int(right["length"].sum()))
    if most == 0:
        return 1.0
    _, a, b = np.intersect1d(left["digest"], right["digest"], assume_unique=True, return_indices=True)
    return float(np.minimum(left["length"][a], right["length"][b]).sum()) / most


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """The share of ``part``'s length whose chunks also stand in ``whole``; 1 for an empty part."""
    size = int(part["length"].sum())
    # By sorting: the lookup table that NumPy takes for close values can't be built over big-endian digests.
    shared = np.isin(part["digest"], whole["digest"], kind="sort")
    return float(part["length"][shared].sum()) / size if size else 1.0


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Rows of one sorted range with the text that follows each; visitors only follow."""
    held = None
    for batch in batches:
        ids, texts, visitors = (batch.column(c).to_pylist() for c in ("doc_id", "text", "visitor"))
        rows = []
        for doc, text, visitor in zip(ids, texts, visitors):
            if held is not None:
                rows.append((*held, text or ""))
            held = None if visitor else (doc, text or "")
            if visitor:
                break
        yield rows


def neighbour_fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text, of an edited form of it, and how alike it is to that and to the next text.

    The edited form has the last quarter of its characters replaced by the first
    characters of the next document, in ascending id order; the first follows the
    last.  A null text counts as empty.  An empty table gives no rows.
    """

    def compare(batches):
        after, ahead = None, None
        for rows in _with_next(batches):
            out = []
            for doc, text, following in rows:
                kept = len(text) - len(text) // 4
                edited = (text[:kept] + following[:len(text) - kept]).encode("utf-8", "surrogatepass")
                own = ahead if after is text and ahead is not None else fingerprint(text.encode("utf-8", "surrogatepass"))
                changed, ahead = fingerprint(edited), fingerprint(following.encode("utf-8", "surrogatepass"))
                after = following
                out.append((
                    doc, len(text), hashlib.sha256(edited).hexdigest(), own.tobytes().hex(), changed.tobytes().hex(),
                    likeness(own, changed), likeness(own, ahead), containment(own, changed),
                ))
            columns = [list(c) for c in zip(*out)] if out else [[]] * len(_RESULT)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _RESULT.types)], schema=_RESULT)

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return in_key_order(rows, "doc_id", with_next=True).mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, kept_share double",
    )


_RESULT = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64())]
    + [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    + [(c, pa.float64()) for c in ("near_edited", "near_next", "kept_share")]
)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chunk fingerprints of the corpus, with their likeness to an edited text and to the next document."""
    return neighbour_fingerprints(spark.read.parquet(f"{base_dir}/documents.parquet"))
