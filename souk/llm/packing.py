"""Packing documents into training sequences of a fixed length with little padding.

Each document's ids are cut into pieces of at most one sequence.  The pieces
are dealt at random into groups of a few thousand, and each group is packed by
first-fit decreasing: the longest piece first, each into the first sequence
with enough room.  A tournament tree over the room left finds that sequence in
logarithmic time.  Groups don't depend on each other, so they run in parallel,
and a few thousand pieces fill their sequences almost wholly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.ragged import slices, text_bytes
from souk.llm.tokens import TokenIds, read_tokenizer, worker_table

GROUP_PIECES = 4096


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there; ``lengths`` must fall or stay equal."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)  # room[k] is the most room in any sequence below node k
    where, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        where[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return where, offsets


def pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int, end_id: int,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids, closed by ``end_id`` and cut into pieces of at most one sequence."""
    settings = read_tokenizer(tokenizer_path)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_table(TokenIds, settings)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in slices(offsets):
                ids, ends = table.encode(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first], end_id)
                rows, starts, lengths, sums = [], [], [], []
                for i, (begin, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
                    for at in range(begin, end, sequence_tokens):
                        piece = ids[at: min(at + sequence_tokens, end)]
                        rows.append(i)
                        starts.append(at - begin)
                        lengths.append(len(piece))
                        sums.append(zlib.crc32(piece.astype("<u4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(sums, pa.int64()), pa.array(np.diff(ends)[rows])], names)

    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return texts.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def pack(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    Returns doc_id, start (the document's ids before the piece), length,
    ids_crc32, doc_tokens, sequence_id and offset.  Each id lies in exactly one
    piece, and a sequence's pieces follow one another from 0 without gaps.  A
    null or empty text is its end id alone; a repeated row is packed again; an
    empty table gives no rows.
    """
    size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(docs[text_col])), F.lit(0))).first()
    groups = 1 + (size[0] + size[1] // sequence_tokens) // GROUP_PIECES
    cut = pieces(docs, tokenizer_path, sequence_tokens, end_id, id_col, text_col)

    def fill(table: pa.Table) -> pa.Table:
        columns = {n: table[n].fill_null(-1).to_numpy() for n in ("doc_id", "start", "length", "ids_crc32")}
        order = np.lexsort((columns["ids_crc32"], columns["start"], columns["doc_id"], -columns["length"]))
        where, offsets = first_fit_decreasing(columns["length"][order], sequence_tokens)
        table = table.take(pa.array(order))
        group = table["piece_group"].to_numpy()
        return (table.drop_columns(["piece_group"]).append_column("sequence_id", pa.array((group << 32) + where))
                .append_column("offset", pa.array(offsets)))

    dealt = cut.withColumn("piece_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("piece_group").applyInArrow(fill, ", ".join(f"{n} long" for n in [*cut.columns, "sequence_id", "offset"]))
