"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark partition.

Texts are never shuffled. Each task splits its texts into words, and one recursive query applies
the BPE merges to all uncached words. The token ids match tiktoken's `encode_ordinary`.
"""

import base64
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from mindgauge.llm import arrays
from mindgauge.llm.blocks import add_columns_per_task, iter_block_slices
from mindgauge.llm.chunks import CHUNKED_BLOCK_SIZE, CachedEncoder, make_chunked_encoder

# Pre-tokenization pattern that GPT-2-style byte-level vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A row is the token at bytes pos..hi of a word, with the `previous` token at lo..pos and the rank
# of that pair. Each step removes the row of a word's best pair and updates its two neighbours.
CONTRACT_WORDS_SQL = """
WITH RECURSIVE state(word, lo, pos, hi, previous, token, done, rank) AS (
    SELECT word, pos - 1, pos, pos + 1, previous, token, false, rank
    FROM symbols LEFT JOIN merges USING (previous, token)
  UNION ALL
    SELECT contracted.*, merges.rank
    FROM (
        SELECT word,
               if(s.pos = best.hi, best.lo, s.lo) AS lo,
               s.pos,
               if(s.pos = best.lo, best.hi, s.hi) AS hi,
               if(s.pos = best.hi, best.rank, s.previous) AS previous,
               if(s.pos = best.lo, best.rank, s.token) AS token,
               best.rank IS NULL AS done
        FROM state AS s LEFT JOIN (
            SELECT word,
                   min(rank) AS rank,
                   arg_min(lo, rank * 4294967296 + pos) AS lo,
                   arg_min(hi, rank * 4294967296 + pos) AS hi
            FROM state WHERE rank IS NOT NULL GROUP BY word
        ) AS best USING (word)
        WHERE NOT s.done AND s.lo IS DISTINCT FROM best.lo
    ) AS contracted LEFT JOIN merges USING (previous, token)
)
SELECT word, token FROM state WHERE done ORDER BY word, pos
"""

DECODE_SQL = """
SELECT text, list(spelling ORDER BY pos) AS spellings
FROM ids JOIN tokens USING (token) GROUP BY text ORDER BY text
"""

# The queries already put the large side of each join first, and a Spark task gets one core.
_DUCKDB_SETTINGS = {
    "threads": 1,
    "disabled_optimizers": "join_order,build_side_probe_side",
    "temp_directory": "",
}
_ROWS_PER_QUERY = 2**18
_LONG_WORD_BYTES = 256


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: `tokens` (token, spelling) and `merges` (previous, token, rank)."""

    tokens: pa.Table
    merges: pa.Table

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a tiktoken rank file, which only needs to exist on the driver."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from token ranks, which also serve as token ids.

        Two tokens can merge if their concatenated bytes are also a token.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        return cls(
            pa.table(
                {"token": pa.array(ranks.values(), pa.int32()), "spelling": list(ranks)}
            ),
            pa.table(list(columns), names=["previous", "token", "rank"]),
        )


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with the token ids of `text`; null or empty text gives an empty array.

    Among pairs of equal rank, the leftmost merges first. All rows, including duplicates, and all
    other columns are preserved; an existing `ids` column is overwritten.
    """

    def make_block_fn():
        codec = BpeCodec(vocabulary)
        return lambda texts: [codec.encode(texts)]

    return add_columns_per_task(
        docs_df, "ids array<int>", make_block_fn, block_size=CHUNKED_BLOCK_SIZE
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the bytes decoded from `ids`.

    A null array decodes to empty bytes, and an array with a null or unknown id decodes to null.
    """

    def make_block_fn():
        codec = BpeCodec(vocabulary)
        return lambda ids: [codec.decode(ids)]

    ids = col("ids").cast("array<bigint>")
    return add_columns_per_task(encoded_df, "decoded binary", make_block_fn, ids)


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run `encode` followed by `decode` in one Python worker instead of two."""

    def make_block_fn():
        codec = BpeCodec(vocabulary)
        return lambda texts: [ids := codec.encode(texts), codec.decode(ids)]

    schema_ddl = "ids array<int>, decoded binary"
    return add_columns_per_task(
        docs_df, schema_ddl, make_block_fn, block_size=CHUNKED_BLOCK_SIZE
    )


def make_word_splitter() -> Callable[[str], list[str]]:
    """Return a function that splits a text into the matches of `SPLIT_PATTERN`.

    Letter and digit classes depend on the regex engine's Unicode version. `tokenizers` agrees
    with tiktoken, so the faster `regex` module is used only for ASCII text.
    """
    split_ascii = regex.compile(SPLIT_PATTERN).findall
    split_unicode = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

    def split(text: str) -> list[str]:
        return (
            split_ascii(text)
            if text.isascii()
            else [word for word, _ in split_unicode(text)]
        )

    return split


class BpeCodec:
    """Per-task BPE encoder and decoder with an in-memory DuckDB connection and a word cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._database = database = duckdb.connect(config=_DUCKDB_SETTINGS)
        database.from_arrow(vocabulary.tokens).create("tokens")
        database.from_arrow(vocabulary.merges).create("merges")
        encode_words = CachedEncoder(_WordEncoder(database, vocabulary))
        split = make_word_splitter()

        def encode_chunks(chunks: pa.Array) -> pa.ListArray:
            words = pa.array(map(split, chunks.to_pylist()), pa.list_(pa.string()))
            return arrays.concatenate_lists(
                encode_words(words.values), arrays.list_offsets(words)
            )

        self.encode = make_chunked_encoder(encode_chunks)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        row_slices = iter_block_slices(ids, _ROWS_PER_QUERY)
        return pa.concat_arrays(
            [self._decode_part(ids[row_slice]) for row_slice in row_slices]
        )

    def _decode_part(self, ids: pa.ListArray) -> pa.Array:
        lengths = np.diff(arrays.list_offsets(ids))
        text_idx, positions = (
            column.astype(np.int32) for column in arrays.ragged_indices(lengths)
        )
        ids_table = pa.table(
            {"text": text_idx, "pos": positions, "token": ids.flatten()}
        )
        result = (
            self._database.register("ids", ids_table).sql(DECODE_SQL).to_arrow_table()
        )
        token_bytes = result["spellings"].combine_chunks()
        matched_counts = np.zeros(len(ids), np.int64)
        matched_counts[result["text"].to_numpy()] = np.diff(
            arrays.list_offsets(token_bytes)
        )
        data, offsets = arrays.strings_to_buffers(token_bytes.flatten())
        decoded = arrays.strings_from_buffers(
            data, offsets[arrays.lengths_to_offsets(matched_counts)], pa.binary()
        )
        return pc.if_else(matched_counts == lengths, decoded, None)


class _WordEncoder:
    def __init__(self, database: duckdb.DuckDBPyConnection, vocabulary: Vocabulary):
        self._database = database
        self._tokens = vocabulary.tokens
        self._byte_ids = self._look_up(
            pa.array([bytes([b]) for b in range(256)])
        ).to_numpy()

    def __call__(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.binary())
        whole_word_ids = self._look_up(words)
        is_long = pc.binary_length(words).to_numpy() > _LONG_WORD_BYTES
        strategy = np.where(whole_word_ids.is_valid(), 0, 1 + is_long)
        single_token_ids = whole_word_ids.drop_null()
        long_word_ids = [
            self._splice(word) for word in words.filter(strategy == 2).to_pylist()
        ]
        ids_by_strategy = [
            arrays.lists_from_offsets(
                single_token_ids, np.arange(len(single_token_ids) + 1)
            ),
            self._contract(words.filter(strategy == 1)),
            pa.array(long_word_ids, pa.list_(pa.int32())),
        ]
        return pa.concat_arrays(ids_by_strategy).take(
            np.argsort(np.argsort(strategy, kind="stable"))
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(words, self._tokens["spelling"])
        return self._tokens["token"].take(indices).combine_chunks()

    def _contract(self, words: pa.Array) -> pa.ListArray:
        data, offsets = arrays.strings_to_buffers(words)
        if len(data) > _ROWS_PER_QUERY and len(words) > 1:
            mid = len(words) // 2
            return pa.concat_arrays(
                [self._contract(words[:mid]), self._contract(words[mid:])]
            )
        word, pos = (
            column.astype(np.int32)
            for column in arrays.ragged_indices(np.diff(offsets))
        )
        token = self._byte_ids[data]
        previous = np.where(pos == 0, -1, np.roll(token, 1))
        symbols = pa.table(
            {"word": word, "pos": pos, "previous": previous, "token": token}
        )
        self._database.register("symbols", symbols)
        result = self._database.sql(CONTRACT_WORDS_SQL).to_arrow_table()
        lengths = np.bincount(result["word"].to_numpy(), minlength=len(words))
        return arrays.lists_from_offsets(
            result["token"].to_numpy(), arrays.lengths_to_offsets(lengths)
        )

    def _splice(self, word: bytes) -> list[int]:
        """Encode a long word in overlapping windows, since one merge per step would be quadratic.

        A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is.
        Two windows can therefore be spliced wherever they have the same token at the same offset.
        If there is no such token, the windows are realigned to a token boundary and then widened.
        """
        ids, offsets = [], [0]
        stride, n_windows = 32, 16
        while (encoded_end := offsets[-1]) < len(word):
            anchor = offsets[
                max(0, min(bisect_left(offsets, encoded_end - stride), len(ids) - 1))
            ]
            starts = range(anchor, len(word), stride)[:n_windows]
            windows = self._contract_windows(
                [word[pos : pos + 2 * stride] for pos in starts]
            )
            for start, (window_ids, token_lengths) in zip(starts, windows):
                if not _splice_encodings(
                    ids,
                    offsets,
                    window_ids,
                    list(accumulate(token_lengths, initial=start)),
                ):
                    break
            if offsets[-1] == encoded_end:
                stride *= 2
            n_windows = min(4 * ((offsets[-1] - encoded_end) // stride + 1), 4096)
        return ids

    def _contract_windows(self, windows: list[bytes]) -> zip:
        dict_array = pa.array(windows).dictionary_encode()
        ids = self._contract(dict_array.dictionary).take(dict_array.indices)
        token_bytes = self._tokens["spelling"].take(
            pc.index_in(ids.values, self._tokens["token"])
        )
        token_lengths = arrays.lists_from_offsets(
            pc.binary_length(token_bytes).to_numpy(), arrays.list_offsets(ids)
        )
        return zip(ids.to_pylist(), token_lengths.to_pylist())


def _splice_encodings(
    ids: list[int], offsets: list[int], new_ids: list[int], new_offsets: list[int]
) -> bool:
    """Extend an encoding in place from the first shared token; return whether it was extended."""
    if new_offsets[-1] <= offsets[-1]:
        return False
    for new_idx, (start, token) in enumerate(zip(new_offsets, new_ids)):
        idx = bisect_left(offsets, start)
        if start == 0 or idx < len(ids) and (offsets[idx], ids[idx]) == (start, token):
            ids[idx:], offsets[idx:] = new_ids[new_idx:], new_offsets[new_idx:]
            return True
    return False
