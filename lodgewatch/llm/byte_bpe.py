"""Byte-level byte-pair encoding, and back.

A text is split into pieces, words with the space before them, and every piece
is encoded by itself. Pieces repeat a lot, so each block of documents lists its
distinct ones, and Spark's higher-order functions encode that list: a fold over
the bytes of a piece that merges, again and again, the neighbours whose merged
bytes have the lowest rank. Pieces that a sample of the documents repeats are
encoded once and handed to every task; a block encodes the others itself, so the
sample decides how much work is saved and never what comes out. Blocks never leave
their task: no text is shuffled.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.common import stored

# White space as Unicode defines it.
_S = r"\t-\r \x85\xA0  -     　"
# Splits text for the .tiktoken rank files.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
)
# Bytes from which on a piece merges every equal pair in one step.
LONG_PIECE = 64
# Documents that leave a block in one batch.
DOCUMENTS_AT_ONCE = 1000
# Documents, at most about, in which common pieces are looked for, and how many pieces
# are handed to every task at most: some 40 bytes each.
SAMPLE_DOCUMENTS = 40_000
COMMON_PIECES = 1 << 18
# The rank map is cut into this many small ones, as Spark searches a map from its start.
BUCKETS = 1 << 14
# Around each token while neighbours are merged; bytes are the characters below.
_OPEN, _CLOSE = "Ā", "ā"


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a .tiktoken file: a line has a token's bytes in base64, and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), computing the value once: a fold over nothing, which unlike a
    transform doesn't copy its result."""
    return F.aggregate(F.array(), value, lambda held, _: held, body)


def _rank(ranks: Column, token: Column) -> Column:
    bucket = F.pmod(F.crc32(token.cast("binary")), F.lit(BUCKETS)).cast("int") + 1
    return F.element_at(ranks, bucket)[token]


def _merge(parts: Column, at: Column) -> Column:
    """Merge the pair of neighbours that starts at a position."""
    both = F.array(F.concat(F.element_at(parts, at), F.element_at(parts, at + 1)))
    return F.concat(F.slice(parts, F.lit(1), at - 1), both, F.slice(parts, at + 2, F.size(parts)))


def _merge_every(parts: Column, at: Column) -> Column:
    """Merge that pair wherever it occurs, from the left, which gives the same in
    fewer steps: no pair that includes a merged token ranks before it."""
    a, b = F.element_at(parts, at), F.element_at(parts, at + 1)
    marked = F.concat(F.lit(_OPEN), F.array_join(parts, _CLOSE + _OPEN), F.lit(_CLOSE))
    pair = F.concat(F.lit(_OPEN), a, F.lit(_CLOSE + _OPEN), b, F.lit(_CLOSE))
    merged = F.replace(marked, pair, F.concat(F.lit(_OPEN), a, b, F.lit(_CLOSE)))
    return F.split(F.substring(merged, F.lit(2), F.char_length(merged) - 2), _CLOSE + _OPEN)


def _fold(ranks: Column, text: Column) -> Column:
    """Merge the characters of a text by rank until no two neighbours can be merged."""

    def step(state: Column) -> Column:
        parts = state["parts"]
        pairs = F.zip_with(parts, F.slice(parts, 2, F.size(parts)), lambda a, b: _rank(ranks, F.concat(a, b)))
        merged = lambda at: F.when(F.char_length(text) <= LONG_PIECE, _merge(parts, at)).otherwise(_merge_every(parts, at))
        return _let(
            _let(pairs, lambda found: F.array_position(found, F.array_min(found)).cast("int")),
            lambda at: F.when(at.isNull(), F.struct(parts.alias("parts"), F.lit(True).alias("done"))).otherwise(
                F.struct(merged(at).alias("parts"), F.lit(False).alias("done"))
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.char_length(text)),
        F.struct(F.split(text, "").alias("parts"), F.lit(False).alias("done")),
        lambda state, _: F.when(state["done"], state).otherwise(step(state)),
        lambda state: F.transform(state["parts"], lambda part: _rank(ranks, part)),
    )


def encode_pieces(pieces: Column, ranks: dict[bytes, int]) -> Column:
    """Ids of each piece in an array of binaries of one byte or more."""
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        # Bytes are written as the characters of the same number.
        text = token.decode("latin-1")
        buckets[zlib.crc32(text.encode()) % BUCKETS][text] = rank
    # A constant that Spark parses once, while it plans the query. It is named once
    # too: every mention would be a copy of its own in each task.
    constant = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")

    def encode(ranks: Column, text: Column) -> Column:
        return _let(
            _rank(ranks, text), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(_fold(ranks, text))
        )

    return _let(
        constant,
        lambda ranks: F.transform(pieces, lambda p: _let(F.decode(p, "ISO-8859-1"), lambda text: encode(ranks, text))),
    )


def decode_ids(lists: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that each of several arrays of ids stands for."""
    tokens = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token.decode("latin-1")
    constant = F.from_json(F.lit(json.dumps(tokens)), "array<string>")

    def decode(tokens: Column, ids: Column) -> Column:
        return F.encode(F.array_join(F.transform(ids, lambda i: F.element_at(tokens, i + 1)), ""), "ISO-8859-1")

    return _let(constant, lambda tokens: F.transform(lists, lambda ids: decode(tokens, ids)))


def _pieces() -> Column:
    return F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PATTERN), F.lit(0))


def common_pieces(docs: DataFrame, ranks: dict[bytes, int]) -> pa.Table:
    """piece, ids and decoded of the pieces that a sample of the documents repeats most.

    Where more than ``COMMON_PIECES`` are repeated, those that occur more often.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1))
    seen = docs.select("text").sample(share, seed=1).select(F.explode(_pieces()).alias("piece"))
    counts = stored(seen.groupBy("piece").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "common-pieces")
    # Numbers of pieces by how often they occur, up to a thousand times.
    capped = F.least("n", F.lit(1000))
    least, pieces = 1001, 0
    for n, more in sorted(counts.groupBy(capped).count().collect(), reverse=True):
        pieces += more
        if pieces > COMMON_PIECES:
            break
        least = n
    chosen = counts.filter(capped >= least).select(F.col("piece").cast("binary").alias("piece"))
    # Dealt out and stored first: a plan that holds the ranks is large, and adaptive
    # execution would describe it anew after each shuffle.
    dealt = chosen.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    return (
        stored(dealt, "common-pieces-dealt")
        .withColumn("lists", encode_pieces(F.array("piece"), ranks))
        .select("piece", F.col("lists")[0].alias("ids"), decode_ids(F.col("lists"), ranks)[0].alias("decoded"))
        .toArrow()
        .combine_chunks()
    )


def _column(table: pa.Table, name: str) -> pa.Array:
    chunks = table.column(name).chunks
    return chunks[0] if chunks else pa.array([], table.schema.field(name).type)


def _raw_ids(lists: pa.ListArray) -> pa.Array:
    """Each list of ids as little-endian unsigned 32-bit integers in one binary."""
    ends = 4 * lists.offsets.to_numpy().astype(np.int64)
    raw = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(raw)])


def _joined(values: pa.Array, codes: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The values that codes name, joined from each end to the next."""
    taken = values.take(pa.array(codes))
    at = np.zeros(1, np.int64) if not len(codes) else np.frombuffer(taken.buffers()[1], np.int64)
    data = taken.buffers()[2] or pa.py_buffer(b"")
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(at[ends]), data]).cast(pa.binary())


def _blocks(common: pa.Array) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row per batch of documents: the distinct pieces it has besides the common ones,
    and for each document how many pieces it has and which, common ones counting first."""

    def block(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("pieces")
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.binary())
        number = pc.fill_null(pc.index_in(distinct, value_set=common), -1).to_numpy(zero_copy_only=False).astype(np.int32)
        own = number < 0
        number[own] = len(common) + np.arange(own.sum())
        # The codes are the largest part of a block, so they are made once and never copied.
        codes = number[coded.indices.to_numpy(zero_copy_only=False)]
        ends = pa.array([0, codes.nbytes], pa.int32()).buffers()[1]
        one_row = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [
                one_row(batch.column("doc_id")),
                one_row(pc.list_value_length(lists).cast(pa.int32())),
                pa.Array.from_buffers(pa.binary(), 1, [None, ends, pa.py_buffer(codes)]),
                one_row(distinct.filter(pa.array(own))),
            ],
            names=["doc_ids", "n_pieces", "codes", "pieces"],
        )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = block(batch)
                # A worker waits with its block while the next step works: it keeps no more than that.
                del batch
                pa.default_memory_pool().release_unused()
                yield made

    return each


def _documents(common_ids: pa.Array, common_bytes: pa.Array) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The documents of each block, with the ids and bytes of their pieces joined."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                column = lambda name: batch.column(name)[row].values
                ids = pa.concat_arrays([common_ids, _raw_ids(column("ids"))])
                decoded = pa.concat_arrays([common_bytes, column("decoded").cast(pa.large_binary())])
                codes = np.frombuffer(batch.column("codes")[row].as_buffer(), np.int32)
                ends = np.concatenate([[0], np.cumsum(column("n_pieces").to_numpy(), dtype=np.int64)])
                for first in range(0, len(ends) - 1, DOCUMENTS_AT_ONCE):
                    own = ends[first : first + DOCUMENTS_AT_ONCE + 1]
                    named = codes[own[0] : own[-1]]
                    yield pa.RecordBatch.from_arrays(
                        [
                            column("doc_ids")[first : first + len(own) - 1],
                            _joined(ids, named, own - own[0]),
                            _joined(decoded, named, own - own[0]),
                        ],
                        names=["doc_id", "token_ids", "decoded"],
                    )
            pa.default_memory_pool().release_unused()

    return each


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, token_ids (little-endian unsigned 32-bit integers in
    one binary) and decoded, the bytes that the ids decode to.

    Whole texts are encoded, without special tokens. Null and empty texts have no
    tokens. Rows that repeat an id are encoded one by one; an empty table gives an
    empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    common = common_pieces(docs, ranks)
    blocks = docs.select("doc_id", _pieces().alias("pieces")).mapInArrow(
        _blocks(_column(common, "piece")), f"doc_ids array<{id_type}>, n_pieces array<int>, codes binary, pieces array<binary>"
    )
    encoded = blocks.withColumn("ids", encode_pieces(F.col("pieces"), ranks)).select(
        "doc_ids", "n_pieces", "codes", "ids", decode_ids(F.col("ids"), ranks).alias("decoded")
    )
    join = _documents(_raw_ids(_column(common, "ids")), _column(common, "decoded").cast(pa.large_binary()))
    return encoded.mapInArrow(join, f"doc_id {id_type}, token_ids binary, decoded binary")
