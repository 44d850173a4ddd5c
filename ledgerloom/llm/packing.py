"""Pack tokenized documents into training sequences using bounded-space online best fit.

See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001). Each
input partition is packed as an independent stream, so neither texts nor token ids are shuffled.
"""

from collections import deque
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.batches import coalesce_batches, select_texts
from ledgerloom.llm.encoding import ID_BYTES, TextEncoder, pack_ids
from ledgerloom.llm.vocabulary import VOCABULARY_BYTES

# Every stream ends with a partially filled sequence, so very small partitions are coalesced.
MIN_DOCUMENTS_PER_STREAM = 1000

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


class OpenBins:
    """A best-fit bin packer with at most ``limit`` open bins.

    Bit ``n`` of the bitset is set when an open bin has exactly ``n`` free slots.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_free_space = [deque() for _ in range(capacity)]
        self._bitset = self._open = self._begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it and return the bin id and offset.

        If no bin fits, a new one is opened, which may require closing the fullest. Equally full
        bins are chosen in FIFO order.
        """
        fit_mask = self._bitset >> length << length
        if fit_mask:
            free_space = _lowest_set_bit_index(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(_lowest_set_bit_index(self._bitset))
            free_space, bin_id = self._capacity, self._begun
            self._begun += 1
        if free_space > length:
            self._by_free_space[free_space - length].append(bin_id)
            self._bitset |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        queue = self._by_free_space[free_space]
        if len(queue) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return queue.popleft()


def _lowest_set_bit_index(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_open_bins: int = 2048,
    lookahead: int = 2048,
    encoder: type[TextEncoder] = TextEncoder,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its ids and sequence position.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text yields
    only ``end_id``. Only documents longer than ``capacity`` are split, into full chunks and a
    remainder. ``piece`` is the zero-based chunk index, ``start`` is its token offset in the
    document, and ``ids`` holds its ``length`` token ids as little-endian 32-bit integers. The chunk
    is placed at ``offset`` in ``sequence_id``, with no gaps between chunks.

    Chunks are buffered ``lookahead`` at a time and packed longest first, with ties broken by
    ``doc_id``; a lookahead of 1 is strictly online. Every row is packed, including those with null
    or duplicate ids. Empty input returns an empty result.
    """
    # The broadcast size depends on the vocabulary, not on the corpus.
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, int, bytes]]:
        encode = encoder(tokenizer_broadcast.value).encode
        end_token = pack_ids([end_id])
        chunk_bytes = capacity * ID_BYTES
        for batch in map(
            pa.concat_batches, coalesce_batches(batches, VOCABULARY_BYTES)
        ):
            keys = zip(batch["stream"].to_pylist(), batch["doc_id"].to_pylist())
            for (partition_id, doc_id), tokens in zip(keys, encode(batch["text"])):
                ids = tokens.as_py() + end_token
                for chunk_index, byte_offset in enumerate(
                    range(0, len(ids), chunk_bytes)
                ):
                    yield partition_id, doc_id, chunk_index, ids[
                        byte_offset : byte_offset + chunk_bytes
                    ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, max_open_bins)
        for buffer in batched(tokenize_and_chunk(batches), lookahead):
            rows = []
            for partition_id, doc_id, chunk_index, ids in sorted(
                buffer, key=lambda chunk: -len(chunk[-1])
            ):
                length = len(ids) // ID_BYTES
                bin_id, offset = bins.place(length)
                sequence_id = partition_id << 32 | bin_id
                rows.append(
                    (
                        doc_id,
                        chunk_index,
                        chunk_index * capacity,
                        length,
                        ids,
                        sequence_id,
                        offset,
                    )
                )
            yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)

    texts = select_texts(documents).coalesce(
        max(1, documents.count() // MIN_DOCUMENTS_PER_STREAM)
    )
    # Sort so that packing is deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    with_partition_id = sorted_texts.withColumn("stream", F.spark_partition_id())
    return with_partition_id.mapInArrow(
        pack_partition, from_arrow_schema(_PIECES_SCHEMA)
    )
