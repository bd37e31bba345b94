"""Byte-level byte-pair encoding (BPE) and decoding of full texts.

Each text is pre-tokenized into words. A word starts as a doubly linked list of its bytes, and a
priority queue yields the adjacent pair with the lowest merge rank until no merge applies. Decoding
concatenates the tokens' bytes. Both run in the task that scans the rows, so nothing is shuffled.
"""

import heapq
import json
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from pagemill.llm.arrays import Lists, offsets
from pagemill.llm.documents import apply_text_udf, pieces, with_struct_fields

# Letters and digits assigned after Unicode 16, which tokenizer files treat as symbols.
_NEWER_UNICODE_CHARS = (
    "՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝꟢"
    "꟱꭬꭭\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003ffff"
)
# The byte-level pre-tokenizer pattern. Listing the Latin letters first is only an optimization.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d"
    rf"| ?[a-zA-Z[\p{{L}}--[{_NEWER_UNICODE_CHARS}]]]+| ?[\p{{N}}--[{_NEWER_UNICODE_CHARS}]]+| ?[[^\s\p{{L}}\p{{N}}]{_NEWER_UNICODE_CHARS}]+"
    r"|\s+(?!\S)|\s+",
    regex.VERSION1,
)
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_CACHE_SCHEMA = pa.schema({"chunk": pa.string(), "ids": pa.binary()})
_MAX_CACHE_BYTES = 32 << 20
_TOMBSTONE = -1

Merges = dict[tuple[int, int], tuple[int, int]]


class BytePairCodec:
    """Encodes and decodes with the byte-level BPE vocabulary in a ``tokenizer.json`` file.

    The file is read on the driver and broadcast; its size depends only on the vocabulary.
    """

    def __init__(self, spark: SparkSession, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        symbols = _byte_symbols()
        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        )
        merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._byte_ids = [vocab[symbol] for symbol in symbols]
        self._added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(symbols)}
        token_bytes = {
            token_id: (
                token.encode()
                if token in self._added_ids
                else bytes(map(symbol_to_byte.get, token))
            )
            for token, token_id in (vocab | self._added_ids).items()
        }
        # Workers reuse a broadcast across tasks, so the list serves as a per-worker chunk cache.
        self._merges = spark.sparkContext.broadcast((merges, []))
        self._strings = spark.sparkContext.broadcast(
            pa.array(
                [
                    token_bytes.get(token_id, b"")
                    for token_id in range(max(token_bytes) + 2)
                ]
            )
        )

    def encode(self, docs: DataFrame, *, decode_again: bool = False) -> DataFrame:
        """Add ``token_ids`` for each full ``text``, plus ``decoded`` if ``decode_again`` is set.

        Null and empty texts have no tokens. Special tokens that appear in the text are encoded as
        their own ids, and none are inserted. Rows are encoded independently, so duplicates are kept
        and an empty table stays empty. Existing columns with the output names are replaced.
        """
        encoder = _Encoder(self._merges, self._byte_ids, self._added_ids)
        token_bytes = self._strings

        def encode_texts(texts: pa.Array) -> list[pa.Array]:
            ids = encoder.encode(texts)
            return [ids, _decode(ids, token_bytes.value)] if decode_again else [ids]

        fields = "token_ids ARRAY<INT>" + (", decoded STRING" if decode_again else "")
        return with_struct_fields(docs, apply_text_udf(encode_texts, fields))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens.

        A null list decodes to null. Null and unknown ids are skipped, and invalid UTF-8 is replaced
        with U+FFFD.
        """
        token_bytes = self._strings

        @arrow_udf("string")
        def decode_ids(id_lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in pieces(
                (pa.record_batch({"ids": ids}) for ids in id_lists), column="ids"
            ):
                yield _decode(batch["ids"], token_bytes.value)

        return df.withColumn("decoded", decode_ids(col("token_ids").cast("array<int>")))


class _Encoder:
    """Executor-side encoder. Results are cached so each distinct chunk is merged only once."""

    def __init__(
        self, merges: Broadcast, byte_ids: list[int], added_ids: dict[str, int]
    ):
        self._merges = merges
        self._byte_ids = byte_ids
        self._added_ids = added_ids
        longest_first = sorted(map(regex.escape, added_ids), key=len, reverse=True)
        self._added = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = _split_into_chunks(texts)
        dict_encoded = chunks.values.dictionary_encode()
        ids = _to_byte_lists(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        bounds = ids.bounds[chunks.offsets.to_numpy()] // np.intc().itemsize
        return Lists(ids.values.view(np.intc), bounds).to_arrow()

    def _packed_ids(self, chunks: pa.StringArray) -> pa.BinaryArray:
        """Return each chunk's token ids packed as bytes, encoding only the cache misses.

        The cache is stored as Arrow batches, which take a fifth of the memory of a dict.
        """
        _, cache = self._merges.value
        cached = pa.Table.from_batches(cache, _CACHE_SCHEMA)
        if cached.get_total_buffer_size() > _MAX_CACHE_BYTES:
            cache.clear()
        cached = cached.filter(pc.is_in(cached["chunk"], chunks))
        misses = chunks.filter(
            pc.invert(pc.is_in(chunks, cached["chunk"].combine_chunks()))
        )
        encoded = pa.table(
            [misses, list(map(self._encode_chunk, misses.to_pylist()))],
            schema=_CACHE_SCHEMA,
        )
        cache += filter(len, encoded.to_batches())
        combined = pa.concat_tables([cached, encoded])
        indices = pc.index_in(chunks, combined["chunk"].combine_chunks())
        return combined["ids"].combine_chunks().take(indices)

    def _encode_chunk(self, chunk: str) -> bytes:
        (merges, _), ids = self._merges.value, array("i")
        for part in self._added.split(chunk):
            if part in self._added_ids:
                ids.append(self._added_ids[part])
                continue
            for word in _PRETOKENIZE_PATTERN.findall(part):
                ids.extend(
                    merge_symbols(
                        [self._byte_ids[byte] for byte in word.encode()], merges
                    )
                )
        return ids.tobytes()


def _split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts at the word boundaries that can be detected from two adjacent bytes.

    This covers most boundaries: before the last space of a whitespace run, and between a Latin
    letter and a comma or period.
    """
    data = _to_byte_lists(texts.cast("binary").fill_null(b""))
    left, right = data.values[:-1], data.values[1:]
    is_boundary = np.zeros(len(data.values) + 1, bool)
    is_boundary[: len(left)] = (left == ord(" ")) & ~np.isin(
        right, _WHITESPACE_LEAD_BYTES, kind="table"
    )
    is_boundary[data.bounds[data.bounds > 0] - 1] = False
    is_letter = (left | 0x20) - ord("a") < 26
    is_boundary[1 : len(left) + 1] |= is_letter & (
        (right == ord(",")) | (right == ord("."))
    )
    is_boundary[data.bounds] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = map(pa.py_buffer, (chunk_offsets, data.values))
    chunks = pa.StringArray.from_buffers(len(chunk_offsets) - 1, *buffers)
    return pa.ListArray.from_arrays(np.searchsorted(chunk_offsets, data.bounds), chunks)


def _to_byte_lists(values: pa.BinaryArray) -> Lists:
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), b"")[0]
    sizes = pc.binary_length(values).to_numpy()
    return Lists(np.frombuffer(joined.as_py(), np.uint8), offsets(sizes))


def _decode(id_lists: pa.ListArray, token_bytes: pa.BinaryArray) -> pa.StringArray:
    """Decode lists of token ids. Unknown ids map to the empty last entry of ``token_bytes``."""
    ids = (
        pc.list_flatten(id_lists)
        .fill_null(-1)
        .to_numpy()
        .view(np.uint32)
        .clip(max=len(token_bytes) - 1)
    )
    bounds = offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    parts = pa.ListArray.from_arrays(
        bounds, token_bytes.take(ids), mask=id_lists.is_null()
    )
    joined = pc.binary_join(parts, b"").to_pylist()
    return pa.array(
        [data and data.decode(errors="replace") for data in joined], pa.string()
    )


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges in rank order, breaking ties by leftmost position.

    ``merges`` maps a pair to its rank and merged id. Runs in O(n log n), so it scales to words of
    any length.
    """
    symbols, end = [*symbols, _TOMBSTONE], len(symbols)
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 2))
    queue = [
        (*merges[pair], pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]
    heapq.heapify(queue)
    while queue:
        rank, merged, left = heapq.heappop(queue)
        right = next_pos[left]
        # An entry is stale if either symbol has been merged since it was queued.
        if merges.get((symbols[left], symbols[right])) != (rank, merged):
            continue
        symbols[left], symbols[right] = merged, _TOMBSTONE
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for pos in (prev_pos[left], left):
            if pos >= 0 and (
                merge := merges.get((symbols[pos], symbols[next_pos[pos]]))
            ):
                heapq.heappush(queue, (*merge, pos))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _byte_symbols() -> list[str]:
    """Return the byte-to-Unicode table used by byte-level vocabularies.

    Visible characters map to themselves, and other bytes to consecutive code points from U+0100.
    """
    substitutes = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(0x100))
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    token_flags = ("single_word", "lstrip", "rstrip")
    added_tokens = pa.array(
        [token["content"] for token in config["added_tokens"]], pa.string()
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
        or any(
            token.get(flag) for token in config["added_tokens"] for flag in token_flags
        )
        or len(_split_into_chunks(added_tokens).values) != len(added_tokens)
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported.")
