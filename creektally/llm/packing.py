"""Pack tokenized documents into fixed-capacity training sequences.

``split_into_pieces`` tokenizes, ``place_pieces`` assigns each piece to a sequence, and
``assemble_sequences`` concatenates them. Token ids are little-endian unsigned 32-bit integers in a
binary column, which ``numpy.frombuffer(ids, "<u4")`` reads without copying.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creektally.execution import materialize
from creektally.llm.columns import long_array, unique_column_name, utf8
from creektally.llm.packing_plan import plan_layouts
from creektally.llm.tasks import each, prepare_workers
from creektally.llm.tokenizing import (
    MAX_CACHED_WORDS,
    ID_BYTES,
    ids_to_bytes,
    id_encoder,
    vocabulary_path,
)

# Pieces of equal length are ranked in salted groups. These set the approximate minimum rows per
# group and the maximum groups per shuffle partition, which avoids skew on common lengths while
# keeping the number of groups per length small.
RANK_GROUP_ROWS = 500
_GROUPS_PER_PARTITION = 8

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "each",
    "first_sequence",
    "first_offset",
)
_DOCUMENTS_PER_BATCH = 256


def pack_documents(documents: DataFrame, capacity: int = 2048, **options) -> DataFrame:
    """Run ``split_into_pieces`` with ``options`` and assign each piece to a sequence."""
    return place_pieces(
        split_into_pieces(documents, capacity=capacity, **options), capacity
    )


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    cached_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. A null or empty text yields only the end id. Every row is a separate document, even
    if its id is null or duplicated. ``tokenizer_file`` is a ``tokenizers`` JSON file that must be
    readable by all executors, and defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    ``cached_words`` trades worker memory for speed and does not affect the result.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    path = tokenizer_file or vocabulary_path("word_bpe_49k.json")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(path, cached_words)
        for batch in batches:
            for start in range(0, batch.num_rows, _DOCUMENTS_PER_BATCH):
                yield _split_batch(
                    batch.slice(start, _DOCUMENTS_PER_BATCH), encode, capacity, end_id
                )

    prepare_workers(documents.sparkSession)
    texts = documents.select("doc_id", utf8("text").alias("text"))
    return texts.mapInArrow(
        tokenize_and_split, f"doc_id {texts.dtypes[0][1]}, {_PIECE_SCHEMA}"
    )


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset`` to rows of ``doc_id, piece, length``.

    Packing is planned for the whole corpus from a histogram of piece lengths, the only data
    collected to the driver. The plan has a slot for every piece, and pieces are joined to their
    slots by length and rank. A length outside 1 to ``capacity`` raises ``ValueError``. Existing
    ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = materialize(pieces)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    rank_col = unique_column_name(pieces, "_rank")
    slot_col = unique_column_name(pieces, "_slot")
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(counts, capacity))
    rank = F.col(rank_col)
    slot = F.col(slot_col)
    length = F.col("length")
    joined = _with_rank(pieces, counts, rank_col).join(
        F.broadcast(slots.select(F.struct("*").alias(slot_col))),
        (length == slot["length"])
        & rank.between(slot["first_rank"], slot["last_rank"]),
    )
    relative_rank = rank - slot["first_rank"]
    placement_columns = {
        "sequence_id": slot["first_sequence"]
        + F.call_function("div", relative_rank, slot["each"]),
        "offset": slot["first_offset"] + relative_rank % slot["each"] * length,
    }
    return joined.withColumns(placement_columns).drop(rank_col, slot_col)


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with ``ids``, ``length`` and ``pieces`` (for attention masks)."""
    metadata_columns = ("offset", "length", "doc_id", "piece")
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct(F.struct(*metadata_columns).alias("place"), "ids"))
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return sequences.select(
        "sequence_id", "length", ids.alias("ids"), F.col("parts.place").alias("pieces")
    )


def _split_batch(
    batch: pa.RecordBatch, encode: Callable[[bytes], bytes], capacity: int, end_id: int
) -> pa.RecordBatch:
    end_token = ids_to_bytes([end_id])
    capacity_bytes = capacity * ID_BYTES
    row_indices, piece_indices, chunks = [], [], []
    for row_index, text in enumerate(each(batch["text"])):
        ids = encode(text) + end_token
        for piece_index, start in enumerate(range(0, len(ids), capacity_bytes)):
            row_indices.append(row_index)
            piece_indices.append(piece_index)
            chunks.append(ids[start : start + capacity_bytes])
    return pa.record_batch(
        {
            "doc_id": batch.column(0).take(row_indices),
            "piece": pa.array(piece_indices, pa.int32()),
            "start": [piece_index * capacity for piece_index in piece_indices],
            "length": [len(chunk) // ID_BYTES for chunk in chunks],
            "ids": pa.array(chunks, pa.binary()),
        }
    )


def _build_slot_table(counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table of the rank range and placement for each layout and piece length.

    The table has only a few rows per length, so its size is bounded by the capacity.
    """
    slots, next_rank, sequence_id = [], Counter(), 0
    for layout in plan_layouts(counts, capacity):
        offset = 0
        for length, count in sorted(layout.pieces.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += count * layout.sequences
            slots.append(
                (length, first_rank, next_rank[length] - 1, count, sequence_id, offset)
            )
            offset += count * length
        sequence_id += layout.sequences
    slot_type = pa.struct([(name, pa.int64()) for name in _SLOT_COLUMNS])
    return pa.Table.from_struct_array(pa.array(slots, slot_type))


def _with_rank(pieces: DataFrame, counts: Mapping[int, int], name: str) -> DataFrame:
    """Add a zero-based rank per length: the rank within a salted group plus the group's offset."""
    max_groups = _GROUPS_PER_PARTITION * int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts_by_length = (
        counts.get(length, 1) for length in range(max(counts, default=0) + 1)
    )
    groups_per_length = long_array(
        [
            min(math.ceil(count / RANK_GROUP_ROWS), max_groups)
            for count in counts_by_length
        ]
    )
    group_col = unique_column_name(pieces, "_group")
    offset_col = unique_column_name(pieces, "_before")
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"), groups_per_length[F.col("length").cast("int")]
    )
    salted = pieces.withColumn(group_col, F.struct("length", salt.alias("salt")))

    cumulative_window = Window.partitionBy(f"{group_col}.length").orderBy(
        f"{group_col}.salt"
    )
    group_offset = F.sum("count").over(cumulative_window) - F.col("count")
    offsets = (
        salted.groupBy(group_col)
        .count()
        .select(group_col, group_offset.alias(offset_col))
    )
    rank_in_group = (
        F.row_number().over(Window.partitionBy(group_col).orderBy("doc_id", "piece"))
        - 1
    )
    return (
        salted.join(offsets, group_col)
        .withColumn(name, F.col(offset_col) + rank_in_group)
        .drop(group_col, offset_col)
    )
