"""Near-duplicate texts: a Jaccard join on word n-grams, filtered under several token orders.

Two sets whose Jaccard similarity reaches the threshold share a token among the first
few (the prefix) of both, whatever order all tokens are put in.  So a pair is a
candidate only if it passes this test under every one of several orders.  All
orders begin with the rarest tokens.  Most n-grams stand in one text alone, and a text
whose prefix consists of those is similar to nothing and leaves at once.

Equal sets are one node from the start.  Nodes that turn out to be linked share a
component, and later steps only look at pairs between components: a group of
thousands of near copies needs few comparisons, and no link between components is
lost.

N-grams travel as packed arrays, one row for each pair of input batch and bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.components import spread_labels
from dealscope.llm.packed import bucket_of, pack_rows, unique_rows, unpack_rows
from dealscope.llm.words import combine, hash_words, in_parts, ranges, shingles, split_words
from dealscope.session import freeze

ORDERS = 3
# Counts above this are all the same to the orders, so a token this common in one batch needs no total.
COMMON = 64
PAIRS_AT_ONCE = 1 << 18
# Enough to tell the n-grams of two texts apart, and a quarter less to move than 64.
TOKEN_BITS = 48
TOKEN_PARTS = 8


def distinct_shingles(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and n + 1 offsets."""
    offsets, words = split_words(texts)
    offsets, tokens = shingles(offsets, hash_words(words), k)
    tokens >>= np.uint64(64 - TOKEN_BITS)
    for a, b in zip(offsets[:-1], offsets[1:]):
        tokens[a:b].sort()
    fresh = np.ones(len(tokens), dtype=bool)
    fresh[1:] = tokens[1:] != tokens[:-1]
    fresh[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.concatenate([[0], np.cumsum(fresh)])[offsets], tokens[fresh]


def set_digests(offsets: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A code for each set as a whole; equal sets have equal codes."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(combine(tokens, np.full(len(tokens), 7, dtype=np.uint64)))])
    sizes = np.diff(offsets).astype(np.uint64)
    return combine(total[offsets[1:]] - total[offsets[:-1]], sizes).astype(np.int64)


def prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many tokens a set must show under each order."""
    return sizes - (sizes * percent + 99) // 100 + 1


def _shared_tokens(documents: DataFrame, k: int, buckets: int) -> DataFrame:
    """Packed ``node, size, token, seen`` for every token that several nodes have; ``seen`` stops at ``COMMON``."""

    def deal(batches):
        for batch in in_parts(batches):
            offsets, tokens = distinct_shingles(batch.column("text"), k)
            nodes, first = np.unique(set_digests(offsets, tokens), return_index=True)
            sizes = np.diff(offsets)
            kept = np.zeros(len(sizes), dtype=bool)
            kept[first] = True
            own = np.repeat(kept, sizes)
            tokens = tokens[own]
            # Positions of the nodes in the order of the texts, for each token.
            row = np.repeat(np.arange(len(sizes))[kept], sizes[kept])
            digests = np.zeros(len(sizes), dtype=np.int64)
            digests[first] = nodes
            order = np.sort(tokens)
            runs = np.flatnonzero(order[COMMON - 1:] == order[: max(0, len(order) - COMMON + 1)])
            common = np.unique(order[runs])
            known = np.isin(tokens, common) if len(common) else np.zeros(len(tokens), dtype=bool)
            # Common tokens are dealt by node; their own bucket only learns that they are common.
            home = lambda codes: bucket_of(codes << np.uint64(64 - TOKEN_BITS), buckets)
            bucket = np.where(known, bucket_of(digests[row], buckets), home(tokens))
            yield pack_rows(
                np.concatenate([bucket, home(common)]),
                node=np.concatenate([digests[row], np.zeros(len(common), dtype=np.int64)]),
                size=np.concatenate([sizes[row].astype(np.int32) * np.where(known, -1, 1).astype(np.int32), np.zeros(len(common), dtype=np.int32)]),
                high=(np.concatenate([tokens, common]) >> np.uint64(16)).astype(np.uint32),
                low=np.concatenate([tokens, common]).astype(np.uint16),
            )

    def count(batches):
        node, size, high, low = unpack_rows(batches, node="i8", size="i4", high="u4", low="u2")
        token = high.astype(np.uint64) << np.uint64(16) | low
        announced, forwarded, plain = token[size == 0], size < 0, size > 0
        out = [(node[forwarded], -size[forwarded], token[forwarded], np.full(forwarded.sum(), COMMON, dtype=np.uint8))]
        node, size, token = node[plain], size[plain], token[plain]
        order = np.argsort(token)
        same = token[order[1:]] == token[order[:-1]]
        several = np.zeros(len(order), dtype=bool)
        several[1:] |= same
        several[:-1] |= same
        several |= np.isin(token[order], announced)
        order = order[several]
        order = order[np.lexsort((node[order], token[order]))]
        node, size, token = node[order], size[order], token[order]
        fresh = np.ones(len(node), dtype=bool)
        fresh[1:] = (node[1:] != node[:-1]) | (token[1:] != token[:-1])
        node, size, token = node[fresh], size[fresh], token[fresh]
        _, place, times = np.unique(token, return_inverse=True, return_counts=True)
        seen = np.where(np.isin(token, announced), COMMON, np.minimum(times[place], COMMON)).astype(np.uint8)
        kept = seen > 1
        out.append((node[kept], size[kept], token[kept], seen[kept]))
        node, size, token, seen = map(np.concatenate, zip(*out))
        yield pack_rows(bucket_of(node, buckets), node=node, size=size, token=token, seen=seen)

    dealt = documents.mapInArrow(deal, "bucket int, node binary, size binary, high binary, low binary")
    counted = dealt.repartitionById(buckets, "bucket").mapInArrow(
        count, "bucket int, node binary, size binary, token binary, seen binary"
    )
    return counted.repartitionById(buckets, "bucket")


def _prefixes(shared: DataFrame, percent: int) -> DataFrame:
    """Nodes that can have a partner: ``node, size``, their shared ``tokens``, and a prefix for each order."""

    def order(batches):
        node, size, token, seen = unpack_rows(batches, node="i8", size="i4", token="u8", seen="u1")
        by_token = np.lexsort((token, node))
        node, size, token, seen = node[by_token], size[by_token], token[by_token], seen[by_token]
        # A common token can come from several batches for one node.
        fresh = np.ones(len(node), dtype=bool)
        fresh[1:] = (node[1:] != node[:-1]) | (token[1:] != token[:-1])
        node, size, token, seen = node[fresh], size[fresh], token[fresh], seen[fresh]
        nodes, starts, counts = np.unique(node, return_index=True, return_counts=True)
        sizes = size[starts].astype(np.int64)
        show = prefix_length(sizes, percent) - (sizes - counts)
        able = np.flatnonzero(show > 0)
        columns = {"node": pa.array(nodes[able]), "size": pa.array(sizes[able])}
        ends = starts + counts
        columns["tokens"] = pa.array([token[starts[i]:ends[i]].view(np.int64) for i in able], pa.list_(pa.int64()))
        prefixes = []
        for number in range(ORDERS):
            mixed = combine(token, np.full(len(token), number + 1, dtype=np.uint64))
            ranked = token[np.lexsort((mixed, seen, node))].view(np.int64)
            prefixes.append([ranked[starts[i]:starts[i] + show[i]] for i in able])
        columns["prefixes"] = pa.array([list(p) for p in zip(*prefixes)], pa.list_(pa.list_(pa.int64())))
        yield pa.RecordBatch.from_pydict(columns)

    return shared.mapInArrow(order, "node long, size long, tokens array<bigint>, prefixes array<array<bigint>>")


def _similar(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets are similar enough; unshared tokens are in no intersection."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"), F.col("tokens").alias(f"tokens_{name}"))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.filter(both * 100 >= (F.col("size_a") + F.col("size_b") - both) * percent).select("a", "b")


def _hub_pairs(nodes: DataFrame) -> DataFrame:
    """Each node with up to four chosen nodes that have the same first token, for every order.

    A token that very many nodes begin with spreads over ``TOKEN_PARTS`` tasks.
    """
    part = F.pmod("node", F.lit(TOKEN_PARTS)).cast("int").alias("part")
    firsts = nodes.select("node", part, F.posexplode(F.transform("prefixes", lambda p: p[0])).alias("order_no", "token"))
    ranks = [F.xxhash64("node", "order_no", F.lit(i)) for i in range(2)]
    hubs = firsts.groupBy("order_no", "token").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[pick("node", rank) for rank in ranks for pick in (F.min_by, F.max_by)]).alias("hubs")
    )
    parts = F.explode(F.sequence(F.lit(0), F.lit(TOKEN_PARTS - 1))).alias("part")
    hubs = hubs.filter("n > 1").select("order_no", "token", F.array_distinct("hubs").alias("hubs"), parts)
    paired = firsts.join(hubs, ["order_no", "token", "part"]).select("node", F.explode("hubs").alias("hub"))
    return paired.filter("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def _some_at_a_time(rows: np.ndarray, after: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of each of ``rows`` with the ``counts`` positions from ``after`` on."""
    able = counts > 0
    rows, after, counts = rows[able], after[able], counts[able]
    total, start = np.cumsum(counts), 0
    while start < len(rows):
        stop = max(start + 1, int(np.searchsorted(total, total[start] - counts[start] + PAIRS_AT_ONCE, side="right")))
        part = slice(start, stop)
        yield np.repeat(rows[part], counts[part]), ranges(after[part], counts[part])
        start = stop


def _pairs_between(key: np.ndarray, label: np.ndarray, able: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs with one key, different labels and at least one row that is ``able``.

    Rows are sorted by key and label.
    """
    starts = np.concatenate([[True], key[1:] != key[:-1]])
    new_key = np.flatnonzero(starts)
    new_label = np.flatnonzero(starts | np.concatenate([[True], label[1:] != label[:-1]]))
    before = np.concatenate([[0], np.cumsum(able)])
    places = np.flatnonzero(able)

    def spans(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row, the able rows before its run's start and before its end."""
        ends = np.append(begins[1:], len(key))
        return np.repeat(before[begins], ends - begins), np.repeat(before[ends], ends - begins)

    (key_first, key_last), (own_first, own_last) = spans(new_key), spans(new_label)
    rows = np.arange(len(key))
    for some, first, count in (
        (rows, own_last, key_last - own_last),
        (rows[~able], key_first[~able], (own_first - key_first)[~able]),
    ):
        for left, right in _some_at_a_time(some, first, count):
            yield left, places[right]


def _links_between(nodes: DataFrame, labels: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Similar pairs ``a, b`` that join components, found among those that share prefix tokens under every order.

    Nodes are dealt into tiles, and each pair belongs to the cell of its two tiles.  A
    cell receives the token set of each of its nodes once, however many pairs it is in.
    """
    tiles = math.isqrt(2 * buckets) + 1
    cells = tiles * (tiles + 1) // 2

    def deal(batches):
        for batch in batches:
            prefixes = batch.column("prefixes")
            lists = prefixes.flatten()
            tokens = lists.flatten().to_numpy().view(np.uint64)
            counts = np.diff(lists.offsets.to_numpy())
            row = np.repeat(np.repeat(np.arange(batch.num_rows), ORDERS), counts)
            number = np.repeat(np.tile(np.arange(ORDERS, dtype=np.uint64), batch.num_rows), counts)
            key = combine(tokens, number)
            key = (key & ~np.uint64(3)) | number
            take = lambda name: batch.column(name).to_numpy()[row]
            yield pack_rows(
                bucket_of(key, buckets), key=key, **{c: take(c) for c in ("node", "label", "size", "reach")}
            )

    def pair(batches):
        key, *columns = unpack_rows(batches, key="u8", size="i8", reach="i8", node="i8", label="i8")
        if len(key) == 0:
            return
        order = np.lexsort((columns[-1], key))
        key, size, reach, node, label = (c[order] for c in (key, *columns))
        # The smaller of two similar sets is within its own reach.
        for left, right in _pairs_between(key, label, size <= reach):
            near = (size[left] <= reach[right]) & (size[right] <= reach[left])
            left, right = left[near], right[near]
            a, b = np.minimum(node[left], node[right]), np.maximum(node[left], node[right])
            number = (key[left] & np.uint64(3)).astype(np.uint8)
            one, _ = unique_rows(a, b, number)
            a, b, number = a[one], b[one], number[one]
            low, high = np.sort([bucket_of(a, tiles), bucket_of(b, tiles)], axis=0)
            yield pack_rows(high * (high + 1) // 2 + low, a=a, b=b, order_no=number)

    def meet(batches):
        batches = list(batches)
        cell = sorted({c for batch in batches for c in batch.column("bucket").to_pylist()})
        a, b, number = unpack_rows(batches, a="i8", b="i8", order_no="u1")
        one, _ = unique_rows(a, b, number)
        a, b = a[one], b[one]
        one, times = unique_rows(a, b)
        a, b = a[one[times == ORDERS]], b[one[times == ORDERS]]
        if len(a):
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(cell, pa.int32()), "a": [a.tobytes()], "b": [b.tobytes()],
                "nodes": pa.array([np.union1d(a, b)], pa.list_(pa.int64())),
            })

    def verify(batches):
        pairs, sets = [], []
        for batch in batches:
            known = batch.column("node").is_valid()
            pairs += batch.filter(pc.invert(known)).select(["a", "b"]).to_pylist()
            sets.append(batch.filter(known))
        if not pairs:
            return
        a, b = (np.frombuffer(pairs[0][c], np.int64) for c in "ab")
        members = pa.Table.from_batches(sets).sort_by("node").combine_chunks()
        names, sizes, labels = (members[c].to_numpy() for c in ("node", "size", "label"))
        lengths = pc.list_value_length(members["tokens"]).to_numpy().astype(np.int64)
        tokens = pc.list_flatten(members["tokens"]).to_numpy()
        vocabulary, flat = np.unique(tokens, return_inverse=True)
        begins = np.cumsum(lengths) - lengths
        marked = np.zeros(len(vocabulary), dtype=np.int64)
        left, right = np.searchsorted(names, a), np.searchsorted(names, b)
        # Pairs are sorted by their first node: mark its tokens, then count the marks of all partners.
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(left)) + 1, [len(left)]])
        kept = []
        for first, last in zip(cuts[:-1], cuts[1:]):
            own, others = left[first], right[first:last]
            mine = flat[begins[own]:begins[own] + lengths[own]]
            marked[mine] = 1
            at = ranges(begins[others], lengths[others])
            both = np.add.reduceat(marked[flat[at]], np.cumsum(lengths[others]) - lengths[others])
            marked[mine] = 0
            kept.append(both * 100 >= (sizes[own] + sizes[others] - both) * percent)
        kept = np.concatenate(kept)
        # One link between two components is enough.
        one, _ = unique_rows(labels[left[kept]], labels[right[kept]])
        yield pa.RecordBatch.from_pydict({"a": pa.array(a[kept][one]), "b": pa.array(b[kept][one])})

    # The intersection is at most the shared tokens s, so a partner's size is at most s + s / t - size.
    shared = F.size("tokens").cast("long")
    reach = shared + F.floor(shared * 100 / percent) - F.col("size")
    labelled = nodes.join(labels, "node")
    shown = labelled.select("node", "label", "size", reach.alias("reach"), "prefixes")
    dealt = shown.mapInArrow(deal, "bucket int, key binary, node binary, label binary, size binary, reach binary")
    paired = dealt.repartitionById(buckets, "bucket").mapInArrow(pair, "bucket int, a binary, b binary, order_no binary")
    pairs = freeze(paired.repartitionById(cells, "bucket").mapInArrow(meet, "bucket int, a binary, b binary, nodes array<bigint>"))
    wanted = pairs.select("bucket", F.explode("nodes").alias("node")).join(labelled.select("node", "label", "size", "tokens"), "node")
    both = pairs.select("bucket", "a", "b").unionByName(wanted, allowMissingColumns=True)
    return both.repartitionById(cells, "bucket").mapInArrow(verify, "a long, b long")


def duplicate_components(
    documents: DataFrame, k: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    Two texts link when their sets of distinct ``k``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; a component is what links connect, named
    by its smallest id.  A text with fewer than ``k`` words has its whole word sequence
    as only shingle; a null text or one without words links with nothing.  Shingles
    are compared by 48-bit codes and whole sets by 64-bit codes.  Rows that repeat an id are documents of
    their own; a null id never names a component that has another id.
    """
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def describe(batches):
        for batch in in_parts(batches):
            offsets, tokens = distinct_shingles(batch.column("text"), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(set_digests(offsets, tokens))],
                ["doc_id", "n_shingles", "node"],
            )

    sets = freeze(rows.mapInArrow(describe, "doc_id long, n_shingles long, node long"))
    nodes = freeze(_prefixes(_shared_tokens(rows.select("text"), k, buckets), percent))
    labels = nodes.select("node", F.col("node").alias("label"))
    labels = spread_labels(labels, _similar(_hub_pairs(nodes), nodes, percent))
    labels = spread_labels(labels, _links_between(nodes, labels, percent, buckets))
    grouped = sets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    names = grouped.filter("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(names, "label", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return named.select("doc_id", "n_shingles", own.alias("component_id"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate component of every document in the corpus."""
    return duplicate_components(spark.read.parquet(f"{base_dir}/documents.parquet"))
