"""Byte-pair encoding (BPE) and decoding, with encoder input split at forced boundaries.

A merge can only produce a vocabulary token. If two bytes are never adjacent in any token, no merge
can join them, so text can be split at that forced boundary and the fragments encoded independently.
Texts are first split into runs at the forced boundaries that end a word. Runs repeat often, so they
are deduplicated within each batch. Each distinct run is normalised and split at its remaining
forced boundaries, and merges are vectorised in numpy across all fragments in the batch.

Each text's token ids are packed into one binary value of little-endian unsigned 32-bit integers.
Training loaders read this layout, and Spark can measure, slice, concatenate and hash it without
Python. No shuffle is required.
"""

import json
import re
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Tokenizer

from macrofund.llm.batches import (
    make_batch_udf,
    binary_array,
    flatten_code_points,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    decode_utf8,
)
from macrofund.llm.columns import WHITE_SPACE, null_to_empty, with_struct_fields

ID_BYTES = 4
# Larger batches contain a higher share of duplicate runs.
_BATCH_BYTES = 4 << 20
_NO_MERGE = np.iinfo(np.uint32).max
_PROBE_TEXT = " It's  a\ttest.\n\nCafé \xa0 n°1234,\r\n ΟΔΟΣ 語 camelCase ABCdef, "


def encode(
    df: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Tokenize `text` into a packed `ids` column, matching the tokenizers library.

    Texts are not truncated and no special tokens are added, but special tokens already in a text
    map to their ids. Null text is treated as empty and yields no ids. All rows, including
    duplicates, and all other columns are preserved; an existing `ids` column is replaced.
    """
    encode_udf = make_batch_udf(
        "encode", Encoder(tokenizer_path), "binary", _BATCH_BYTES
    )
    return df.withColumn(ids, encode_udf(null_to_empty(text)))


def decode(
    df: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode `ids` into a `text` column as the tokenizers library does, keeping special tokens.

    Null or empty ids yield an empty string, and unknown ids are skipped. If the tokenizer has no
    decoder, its raw tokens are joined with spaces. An existing `text` column is replaced.
    """
    decode_udf = make_batch_udf("decode", _make_decoder(tokenizer_path), "string")
    return df.withColumn(text, decode_udf(coalesce(ids, lit(b""))))


def round_trip(
    df: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two.

    The `text` column is replaced with the text as a model will see it.
    """
    encoder = Encoder(tokenizer_path)
    decoder = _make_decoder(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoded = encoder(texts)
        return pa.StructArray.from_arrays([encoded, decoder(encoded)], [ids, text])

    round_trip_udf = make_batch_udf(
        "encode", encode_and_decode, f"`{ids}` binary, `{text}` string", _BATCH_BYTES
    )
    return with_struct_fields(df, round_trip_udf(null_to_empty(text)), ids, text)


def count_token_ids(ids: Column | str) -> Column:
    """Count the token ids in a packed binary value."""
    return (octet_length(ids) / ID_BYTES).cast("long")


def unpack_token_ids(ids: Column | str) -> Column:
    """Unpack a binary value into an array of token ids. Null yields an empty array."""

    def unpack(packed_ids: pa.Array) -> pa.Array:
        token_ids, offsets = _flatten_token_ids(packed_ids)
        return list_array(token_ids.astype(np.int64), offsets)

    return make_batch_udf("id_list", unpack, "array<long>")(coalesce(ids, lit(b"")))


class Encoder:
    """Batch BPE encoder. Only normalisation and pre-tokenisation are delegated to the library."""

    def __init__(self, tokenizer_path: str):
        spec = _read_spec(tokenizer_path)
        tokenizer = Tokenizer.from_file(tokenizer_path)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._letter_of_byte = _byte_level_alphabet()

        # Represent each added token with a unique placeholder character that never merges.
        added_tokens = _added(spec)
        placeholder_start = self._letter_of_byte.max() + 1
        self._stand_ins = {
            token: chr(placeholder_start + i) for i, token in enumerate(added_tokens)
        }
        added_pattern = (
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._added = re.compile(f"({added_pattern})")
        chars = list(map(chr, range(placeholder_start)))
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    *(vocabulary.get(char + ending, 0) for char in chars),
                    *added_tokens.values(),
                ]
            )
            for ending in ("", suffix)
        )

        pairs = {
            pair
            for token in vocabulary
            for pair in pairwise(token.removesuffix(suffix))
        }
        pairs |= {
            pair for token in added_tokens for pair in pairwise(self._spell(token))
        }
        self._is_forced = np.ones((len(self._inner_ids),) * 2, bool)
        for left, right in pairs:
            self._is_forced[ord(left), ord(right)] = False
        self._ends_run = (
            self._is_forced[np.ix_(*[self._letter_of_byte] * 2)]
            & _word_boundary_table()
        )
        self._ends_space = _trailing_whitespace_table()

        # Fast path: most runs are a space plus letters that pre-tokenise to one unchanged word.
        self._lead = " " if self._words(" a") == [self._spell(" a")] else ""
        plain_chars = "".join(
            char
            for char in filter(str.isalpha, map(chr, range(0x800)))
            if self._words(f" a{char}a") == [self._spell(f"{self._lead}a{char}a")]
        )
        self._plain_run = f"^ [{plain_chars}]+$"

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._ranked_pairs = pd.Index(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in merges]
        )
        self._merged_ids = np.array([vocabulary[a + b] for a, b in merges], np.int64)

        tokenizer.no_padding()
        tokenizer.no_truncation()
        expected = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if _flatten_token_ids(self(pa.array([_PROBE_TEXT])))[0].tolist() != expected:
            raise ValueError(f"{tokenizer_path} does not encode words independently.")

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        run_offsets = self._run_bounds(data, offsets)
        runs = binary_array(data, run_offsets).dictionary_encode()
        distinct_runs = runs.dictionary.cast(pa.string())
        is_plain = np.asarray(pc.match_substring_regex(distinct_runs, self._plain_run))
        plain_runs = distinct_runs.filter(is_plain)
        other_runs = distinct_runs.filter(~is_plain)
        encoded = pa.concat_arrays(
            [self._encode_plain(plain_runs), self._encode_any(other_runs)]
        )
        encoded_idx = (
            np.where(
                is_plain, is_plain.cumsum(), len(plain_runs) + (~is_plain).cumsum()
            )
            - 1
        )
        ids, id_offsets = flatten_bytes(encoded.take(encoded_idx).take(runs.indices))
        return binary_array(ids, id_offsets[np.searchsorted(run_offsets, offsets)])

    def _run_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets of text boundaries and of forced boundaries that end a pre-token."""
        positions = np.flatnonzero(data[2:] <= ord(".")) + 2
        prev_bytes = data[positions - 1]
        is_boundary = np.zeros(len(data) + 1, bool)
        follows_space = self._ends_space[data[positions - 2], prev_bytes]
        is_boundary[positions] = (
            self._ends_run[prev_bytes, data[positions]] & ~follows_space
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _spell(self, text: str) -> str:
        return "".join(map(chr, self._letter_of_byte[list(text.encode())]))

    def _words(self, run: str) -> list[str]:
        """Split a run into pre-tokens in the byte-level alphabet (one character per byte)."""
        if run in self._stand_ins:
            return [self._stand_ins[run]]
        if self._added.search(run):
            return [
                word for part in self._added.split(run) for word in self._words(part)
            ]
        if self._normalizer is not None:
            run = self._normalizer.normalize_str(run)
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(run)]

    def _encode_plain(self, runs: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(runs if self._lead else pc.ascii_ltrim(runs, " "))
        return self._encode_words(self._letter_of_byte[data], offsets, offsets)

    def _encode_any(self, runs: pa.Array) -> pa.Array:
        words = list(map(self._words, runs.to_pylist()))
        code_points, offsets = flatten_code_points(list(chain.from_iterable(words)))
        return self._encode_words(
            code_points, offsets, offsets[lengths_to_offsets(list(map(len, words)))]
        )

    def _encode_words(
        self, code_points: np.ndarray, word_offsets: np.ndarray, run_offsets: np.ndarray
    ) -> pa.Array:
        """Return each run's packed token ids, given word and run offsets into `code_points`."""
        ids = self._inner_ids[code_points]
        word_ends = word_offsets[1:] - 1
        ids[word_ends] = self._final_ids[code_points[word_ends]]
        ends_fragment = self._is_forced[code_points, np.roll(code_points, -1)]
        ends_fragment[word_ends] = True
        keep_mask = self._merge(ids, ends_fragment)
        return binary_array(
            ids[keep_mask].astype("<u4"), lengths_to_offsets(keep_mask)[run_offsets]
        )

    def _merge(self, ids: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Merge each fragment's best pair per pass, in place, and return a mask of ids to keep."""
        keep_mask, positions = np.ones(len(ids), bool), np.arange(len(ids))
        ranks, is_stale = np.full(len(ids), _NO_MERGE, np.uint32), keep_mask.copy()
        while len(positions):
            stale_idx = np.flatnonzero(is_stale & ~is_last)
            pairs = ids[positions[stale_idx]] << 32 | ids[positions[stale_idx + 1]]
            ranks[stale_idx] = self._ranked_pairs.get_indexer(pairs).astype(np.uint32)
            offsets = np.append(0, np.flatnonzero(is_last) + 1)
            best_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = best_ranks != _NO_MERGE
            merge_idx = np.flatnonzero(is_active & (ranks == best_ranks))
            # For overlapping pairs, as in "aaa", merge every other one, starting from the left.
            chain_starts = np.maximum.accumulate(
                merge_idx * (np.diff(merge_idx, prepend=-2) != 1)
            )
            merge_idx = merge_idx[(merge_idx - chain_starts) % 2 == 0]

            ids[positions[merge_idx]] = self._merged_ids[ranks[merge_idx]]
            ranks[merge_idx], is_last[merge_idx] = _NO_MERGE, is_last[merge_idx + 1]
            keep_mask[positions[merge_idx + 1]] = is_active[merge_idx + 1] = False
            is_stale = np.zeros(len(positions), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            active_idx = np.flatnonzero(is_active)
            positions, ranks, is_last, is_stale = (
                a[active_idx] for a in (positions, ranks, is_last, is_stale)
            )
        return keep_mask


def _make_decoder(tokenizer_path: str) -> Callable[[pa.Array], pa.Array]:
    spec = _read_spec(tokenizer_path)
    id_to_token = {
        token_id: token
        for token, token_id in (spec["model"]["vocab"] | _added(spec)).items()
    }
    char_to_byte = {
        chr(code_point): byte for byte, code_point in enumerate(_byte_level_alphabet())
    }
    use_raw_tokens = spec["decoder"] is None

    def token_to_bytes(token: str) -> bytes:
        if use_raw_tokens or not char_to_byte.keys() >= set(token):
            return token.encode()
        return bytes(map(char_to_byte.get, token))

    token_bytes = pa.array(
        [token_to_bytes(id_to_token[token_id]) for token_id in range(len(id_to_token))]
    )

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        token_ids, offsets = _flatten_token_ids(packed_ids)
        in_vocab = token_ids < len(token_bytes)
        parts = list_array(
            token_bytes.take(token_ids[in_vocab]), lengths_to_offsets(in_vocab)[offsets]
        )
        return decode_utf8(pc.binary_join(parts, b" " if use_raw_tokens else b""))

    return decode_batch


def _read_spec(tokenizer_path: str) -> dict:
    spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    model = spec["model"]
    decoder = spec["decoder"] or {"type": "ByteLevel"}
    unsupported_options = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in spec["added_tokens"]:
        unsupported_options += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported_options += [token["normalized"] and spec["normalizer"]]
    is_supported = (model["type"], decoder["type"]) == ("BPE", "ByteLevel") and not any(
        unsupported_options
    )
    if not is_supported or any(
        chr(code_point) not in model["vocab"] for code_point in _byte_level_alphabet()
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer.")
    return spec


def _added(spec: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in spec["added_tokens"]}


def _byte_level_alphabet() -> np.ndarray:
    """Map each byte to its vocabulary code point: itself if visible, otherwise 256 or above."""
    is_visible = np.array(
        [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    )
    return np.where(is_visible, np.arange(256), 255 + np.cumsum(~is_visible))


def _word_boundary_table() -> np.ndarray:
    """Flag byte pairs whose second byte is whitespace, or a comma or period after a letter."""
    table = np.zeros((256, 256), bool)
    table[:, list(WHITE_SPACE.encode())] = True
    table[np.ix_(list(ascii_letters.encode()), list(b",."))] = True
    return table


def _trailing_whitespace_table() -> np.ndarray:
    """Flag byte pairs whose second byte may be the last byte of a Unicode whitespace character."""
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x10000))):
        *prefix, last_byte = space.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


def _flatten_token_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed_ids)
    if (offsets % ID_BYTES).any():
        raise ValueError(f"Ids must take {ID_BYTES} bytes each.")
    return data.view("<u4"), offsets // ID_BYTES
