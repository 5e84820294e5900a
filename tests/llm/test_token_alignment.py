"""Token alignment against a plain Python version, on texts made up for the test."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dealscope.llm import token_alignment

TEXTS = [
    None, "", " ", "a  b", " lead", "trail ", "a\n \n b \n\n c", "x▁y", "<|endoftext|> and <s> are plain", "Ünï 日本 \U0001F600",
    "some words of a text", "some words of a text", "unbelievably longwinded " * 3000, "<0x41>",
]


def _spellings(tokens_a, tokens_b):
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    one = lambda i: bytes(byte_of[c] for c in tokens_a.id_to_token(i))
    piece = tokens_b.id_to_piece
    return one, lambda i: bytes([int(piece(i)[3:5], 16)]) if tokens_b.is_byte(i) else piece(i).replace("▁", " ").encode()


def test_alignment_matches_common_ends(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    spell_a, spell_b = _spellings(a, b)
    expected, counts = {}, Counter()
    for number, text in enumerate(TEXTS):
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        bytes_a, bytes_b = [spell_a(i) for i in ids[0]], [spell_b(i) for i in ids[1]]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {(" " + text).encode()}:
            expected[number] = (0, 0, "", [])
            continue
        ends = [{end: i for i, end in enumerate(accumulate(map(len, side)))} for side in (bytes_a, bytes_b)]
        groups, links, before = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            i, j = ends[0][end], ends[1][end]
            groups.append(",".join(map(str, ids[0][before[0]:i + 1])) + "|" + ",".join(map(str, ids[1][before[1]:j + 1])))
            links.append((ids[0][i], ids[1][j]))
            before = i + 1, j + 1
        counts.update(links)
        expected[number] = (len(ids[0]), len(ids[1]), ";".join(groups), links)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    aligned = token_alignment.align_tokens(rows.repartition(3), *files)
    for r in token_alignment.judge_links(aligned).collect():
        n_a, n_b, groups, links = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_groups) == (n_a, n_b, groups, len(links)), r.doc_id
        assert r.n_best == sum(counts[link] == best[link[1]] for link in links)
        assert r.count_sum == sum(counts[link] for link in links) and r.n_overlaps >= len(links)
    assert token_alignment.judge_links(token_alignment.align_tokens(rows.limit(0), *files)).count() == 0


def test_job_reports_digests(spark, tmp_path):
    rows = [(1, "some words"), (None, None), (1, "some words")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = token_alignment.corpus_alignment(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == [None, 1, 1] and found[0].groups_sha256 == "" and found[1] == found[2]
    assert len(found[1].groups_sha256) == len(hashlib.sha256().hexdigest())


def test_a_tokenizer_never_holds_the_results_of_a_whole_batch():
    class Letters:
        spelling = pa.array([bytes([i]) for i in range(128)], pa.binary())
        asked = []

        def encode(self, pieces):
            self.asked.append(len(pieces))
            return [list(f" {p}".encode()) for p in pieces]

    side = Letters()
    text = " ".join(map(str, range(20_000)))
    a, b = token_alignment.tokenize_both(pa.array([text, None, "7"]), [side, side])
    assert bytes(a.ids.tolist()).decode() == f" {text} 7" and a.ids.tolist() == b.ids.tolist()
    assert sum(side.asked) == 40_000 and max(side.asked) < 5_000
