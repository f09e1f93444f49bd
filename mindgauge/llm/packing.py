"""Pack tokenized documents into training sequences, splitting only those that are too long.

The bin-packing plan is computed from the histogram of piece lengths, which has at most one row per
length. Each piece is then assigned a slot by its row number among pieces of the same length, so
neither texts nor token ids are shuffled unless the caller keeps the ids.
"""

import json
import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from mindgauge.llm.arrays import list_offsets, strings_from_buffers
from mindgauge.llm.bin_packing import Bins, plan_bins
from mindgauge.llm.blocks import add_columns_per_task, iter_block_slices
from mindgauge.llm.chunks import (
    CHUNKED_BLOCK_SIZE,
    make_chunked_encoder,
    make_batched_encoder,
    is_single_chunk,
)
from mindgauge.sources.scratch import stash

_ID_BYTES = 4
_BYTES_PER_CALL = 2**15
_SLOT_COLUMNS = [
    "length",
    "first_number",
    "numbers",
    "first_sequence",
    "per_bin",
    "first_offset",
]


def tokenize(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Add `ids`: the token ids of the full `text` plus `eos_id`, as little-endian 32-bit integers.

    `tokenizer_path` is a JSON definition for the `tokenizers` library and only needs to exist on
    the driver. No other special tokens are added, and a null or empty text yields just `eos_id`.
    The row count is preserved, and other columns pass through unless they are named `ids`.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    token_lengths = _get_token_byte_lengths(json.loads(tokenizer_json))

    def init_task():
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_batch(strings: pa.Array) -> pa.ListArray:
            encodings = tokenizer.encode_batch_fast(
                strings.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

        def encode(strings: pa.Array) -> pa.ListArray:
            batch_slices = iter_block_slices(strings, _BYTES_PER_CALL)
            return pa.concat_arrays(
                [encode_batch(strings[rows]) for rows in batch_slices]
            )

        can_chunk = token_lengths is not None
        encode_texts = (
            make_chunked_encoder(make_batched_encoder(encode, token_lengths))
            if can_chunk
            else encode
        )
        return lambda texts: [_serialize_ids(encode_texts(texts))]

    encoded = add_columns_per_task(
        docs, "ids binary", init_task, block_size=CHUNKED_BLOCK_SIZE
    )
    return encoded.withColumn(
        "ids", concat("ids", lit(eos_id.to_bytes(_ID_BYTES, "little")))
    )


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split each row's `ids` into pieces of `capacity` tokens; the first piece may be shorter.

    Each output row has the `doc_id`, the `piece` index, the `start` token offset in the document,
    the `length` in tokens, the `ids` and their checksum `ids_crc32`.
    """
    n_ids = expr(f"octet_length(ids) DIV {_ID_BYTES}")
    first_length = (n_ids - 1) % capacity + 1

    def build_piece(stop: Column) -> Column:
        start = greatest(stop - capacity, lit(0))
        ids = substr("ids", start * _ID_BYTES + 1, (stop - start) * _ID_BYTES)
        return struct(
            start.alias("start"), (stop - start).alias("length"), ids.alias("ids")
        )

    pieces = transform(sequence(first_length, n_ids, lit(capacity)), build_piece)
    exploded = tokenized.select(
        "doc_id", posexplode_outer(pieces).alias("piece", "cut")
    )
    return exploded.select(
        "doc_id", "piece", "cut.*", crc32("cut.ids").alias("ids_crc32")
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a `sequence_id` and an `offset` to pieces whose `length` is between 1 and `capacity`.

    Sequences are numbered from 0, are filled without gaps and hold at most `capacity` tokens.
    Every row is assigned a slot, including duplicates; the order among pieces of equal length is
    unspecified. Other columns pass through unless they share a name with a new column.
    """
    # Number pieces within their input partition first, to avoid skew on common lengths.
    position_cols = spark_partition_id().alias(
        "stripe"
    ), monotonically_increasing_id().alias("serial")
    staged = stash(pieces.select(struct("*").alias("row"), "length", *position_cols))
    counts = stash(staged.groupBy("length", "stripe").count())
    histogram = dict(
        counts.groupBy("length").sum("count").limit(capacity + 1).collect()
    )
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every length must be from 1 to {capacity}")
    slots = np.fromiter(
        _iter_slots(plan_bins(histogram, capacity)), (np.int64, len(_SLOT_COLUMNS))
    )
    slots = pieces.sparkSession.createDataFrame(pa.table(list(slots.T), _SLOT_COLUMNS))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("stripe"))
    partition_offsets = counts.select(
        "length", "stripe", (running_total - col("count")).alias("earlier")
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "stripe").orderBy("serial")
    )
    numbered = staged.withColumn("within", local_rank).join(
        partition_offsets, ["length", "stripe"]
    )
    slot_idx = expr("earlier + within - 1 - first_number")
    joined = numbered.join(broadcast(slots), "length").withColumn("turn", slot_idx)
    row = (
        col("row")
        .withField("sequence_id", expr("first_sequence + turn DIV per_bin"))
        .withField("offset", expr("first_offset + turn % per_bin * length"))
    )
    return (
        joined.where("turn >= 0 AND turn < numbers")
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 2
) -> DataFrame:
    """Tokenize, split and pack documents, returning pieces with checksums and slots but no ids."""
    return pack(
        split_into_pieces(tokenize(docs, tokenizer_path, eos_id), capacity).drop("ids"),
        capacity,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces that have `ids` into one row per `sequence_id`.

    Each row has the sequence's `ids` and the start `offsets` of its pieces, for attention masks.
    """
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    columns = "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    return packed.groupBy("sequence_id").agg(pieces).select(*columns)


def _iter_slots(plan: list[Bins]) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_COLUMNS` row per run of each bin pattern, mapping a piece range to slots."""
    n_assigned, first_sequence = Counter(), 0
    for bins in plan:
        offset = 0
        for length, per_bin in bins.runs:
            yield length, n_assigned[
                length
            ], bins.count * per_bin, first_sequence, per_bin, offset
            n_assigned[length] += bins.count * per_bin
            offset += length * per_bin
        first_sequence += bins.count


def _get_token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return token byte lengths by id, or None if the tokenizer is not plain byte-level BPE.

    Plain byte-level BPE supports chunked encoding.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type", "BPE"))
        == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and all(is_single_chunk(token["content"]) for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)


def _serialize_ids(ids: pa.ListArray) -> pa.Array:
    values = ids.flatten().to_numpy().astype("<u4")
    return strings_from_buffers(
        values.view("u1"), list_offsets(ids) * _ID_BYTES, pa.binary()
    )
