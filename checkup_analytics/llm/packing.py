"""Packing tokenized documents into training sequences of fixed capacity.

Only lengths decide where a piece goes, and there are at most as many of them
as the capacity. So the rows are counted by length, the whole corpus is packed
on these counts, and every piece then looks up its place by its length and its
number among the pieces of that length. Counts and plan stay small however
many documents there are.

Pieces above a third of the capacity come first: of these at most two share a
sequence, and each, longest first, is matched with the longest one that still
fits. Shorter pieces follow, longest first, each into the sequence whose gap
it fills best.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkup_analytics.llm.batches import text_batches
from checkup_analytics.llm.numbering import number_rows
from checkup_analytics.session import fresh_location

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
# Ends every document.
END_ID = 0
# Bytes of text tokenized at a time.
BATCH_BYTES = 1_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenizer_path(path: str | None = None) -> str:
    """path, or else the packing tokenizer's file in $TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_pieces(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each document's ids with an end id, cut into pieces of at most capacity.

    Columns: doc_id, piece (from 0), start (ids of the document before it),
    length and the CRC-32 of its ids; with_ids adds ``ids`` itself. A NULL
    text counts as empty and gives one piece, the end id.
    """
    path = tokenizer_path(tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    if with_ids:
        schema = schema.append(pa.field("ids", pa.list_(pa.int32())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from checkup_analytics.llm.tokens import word_tokenizer

        encode = word_tokenizer(path).encode
        for batch in text_batches(batches, BATCH_BYTES):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode([t or "" for t in batch["text"].to_pylist()])):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), *[part.astype("i4")] * with_ids))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            del rows
            pa.default_memory_pool().release_unused()

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES + ", ids array<int>" * with_ids)


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for counts[length] pieces of each length (1 to capacity).

    Rows (length, first, last, sequence, offset, copies): pieces number first
    to last - 1 of that length go copies at a time into consecutive sequences
    from ``sequence`` on, from ``offset`` on.
    """
    plan: list[tuple[int, int, int, int, int, int]] = []
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    # Sequences by their gap: runs (first sequence, number of them).
    gaps: dict[int, list[tuple[int, int]]] = {}
    made = 0

    def place(length: int, sequence: int, sequences: int, offset: int, copies: int) -> None:
        plan.append((length, used[length], used[length] + sequences * copies, sequence, offset, copies))
        used[length] += sequences * copies
        left[length] -= sequences * copies

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        fit = bisect_left(large, capacity - longest + 1) - 1
        # A single one left of its length has no partner of the same length.
        if fit >= 0 and large[fit] == longest and left[longest] == 1:
            fit -= 1
        if fit < 0:
            sequences, filled = left[longest], longest
            place(longest, made, sequences, 0, 1)
        else:
            partner = large[fit]
            sequences = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
            filled = longest + partner
            place(longest, made, sequences, 0, 1)
            place(partner, made, sequences, longest, 1)
        gaps.setdefault(capacity - filled, []).append((made, sequences))
        made += sequences
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        for gap in sorted(g for g in gaps if g >= length):
            copies = gap // length
            while left[length] and gaps.get(gap):
                first, n = gaps[gap].pop()
                full = min(n, left[length] // copies)
                if full:
                    place(length, first, full, capacity - gap, copies)
                    gaps.setdefault(gap - copies * length, []).append((first, full))
                elif rest := left[length]:
                    place(length, first, 1, capacity - gap, rest)
                    gaps.setdefault(gap - rest * length, []).append((first, 1))
                    full = 1
                if n > full:
                    gaps[gap].append((first + full, n - full))
            if not left[length]:
                break
        if left[length]:
            copies = capacity // length
            for each in (copies, left[length] % copies):
                if each and (n := left[length] // each):
                    place(length, made, n, 0, each)
                    gaps.setdefault(capacity - each * length, []).append((made, n))
                    made += n
        gaps = {g: runs for g, runs in gaps.items() if runs}
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """pieces (doc_id, piece, length and more) with their sequence_id and offset.

    pieces is computed once and written to the shared work folder, where token
    ids take less room than in a checkpoint. Repeated rows are separate pieces.
    Places are found without the pieces' other columns, such as their ids, so
    these are moved once.
    """
    written = fresh_location(pieces.sparkSession, "pieces")
    pieces.withColumn("_piece", F.monotonically_increasing_id()).write.parquet(written, compression="zstd")
    keyed = pieces.sparkSession.read.parquet(written)
    counts = {r["length"]: r["count"] for r in keyed.groupBy("length").count().collect()}  # at most capacity rows
    schema = "_length long, _first long, _last long, _sequence long, _offset long, _copies long"
    plan = pieces.sparkSession.createDataFrame(packing_plan(counts, capacity), schema)
    narrow = keyed.select("_piece", "doc_id", "piece", "length", F.lit(0).alias("_one"))
    numbered = number_rows(narrow, "length", "_one", [F.col("doc_id"), F.col("piece")], last=("_piece",))
    number = F.col("position") - F.col("_first")
    places = (
        # A few rows for each length, whatever the number of pieces.
        numbered.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (F.col("position") >= F.col("_first")) & (F.col("position") < F.col("_last")))
        .withColumn("sequence_id", F.col("_sequence") + F.floor(number / F.col("_copies")))
        .withColumn("offset", F.col("_offset") + F.pmod(number, F.col("_copies")) * F.col("length"))
        .select("_piece", "sequence_id", "offset")
    )
    return keyed.join(places, "_piece").select(*pieces.columns, "sequence_id", "offset")


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack them: token_pieces with sequence_id and offset."""
    return pack_pieces(token_pieces(documents, tokenizer, capacity, with_ids), capacity)
