"""Byte-level BPE vocabularies in the ``tokenizers`` library's format, with results identical to that library's."""

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from snapledger.llm.arrays import (
    to_code_points,
    is_ascii_whitespace,
    flatten_list_array,
    slices,
    to_byte_buffer,
    iter_text_slices,
    to_string_array,
    sanitize_text,
)
from snapledger.operators.arrow import portable_arrow_udf

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
SLICE_BYTES = 2**20
_ID_BYTES = 4
# The regex that byte-level tokenizers use to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MAX_FAST_PATH_WORD_BYTES = 2048
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0xC2, 0x9A, 0xA0, 0x80, 0x81)
# Bytes that a vocabulary file stores as their own code point; the rest are mapped to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted byte offsets that no token can span: text boundaries and the starts of whitespace runs.

    The span between two consecutive boundaries, a *word*, tokenizes the same way in any context.
    """
    starts = np.flatnonzero(is_ascii_whitespace(data[1:]) & (data[:-1] > ord(" "))) + 1
    may_follow_space = (data[starts - 1] >= 0x80) & np.isin(
        data[starts - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[starts[~may_follow_space]] = is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _validate_byte_level_bpe(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    is_supported = (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and (pre_tokenizer["use_regex"] and not pre_tokenizer["add_prefix_space"])
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in definition["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "the tokenizer must be a byte-level BPE that neither normalizes nor adds or strips spaces"
        )


@dataclass(frozen=True)
class Vocabulary:
    """A serializable tokenizer that is shipped with tasks, so executors don't need the tokenizer file.

    Attributes:
        version: The file's stem and a digest of the tokenizer definition.
        definition: The tokenizer as JSON.
        tokens: The bytes of each token, indexed by id.
        special_ids: The ids of the added tokens, whose strings always encode as a single token.
        merges_by_id: Whether token ids alone determine how bytes are merged, without the merge list.
    """

    version: str
    definition: str
    tokens: pa.Array
    special_ids: dict[str, int]
    merges_by_id: bool

    def token_sizes(self) -> np.ndarray:
        """Return the length of each token in bytes."""
        return np.diff(to_byte_buffer(self.tokens)[1])

    def decoded(self, id_lists: pa.Array) -> Iterator[bytes]:
        """Yield the decoded bytes of each list of token ids, skipping null and unknown ids."""
        for row_slice in slices(flatten_list_array(id_lists)[1], SLICE_BYTES):
            ids, offsets = flatten_list_array(id_lists[row_slice])
            is_known = (ids >= 0) & (ids < len(self.tokens))
            data, token_offsets = to_byte_buffer(
                self.tokens.take(pa.array(ids, pa.int32(), ~is_known)).fill_null(b"")
            )
            yield from (
                data[start:end].tobytes()
                for start, end in pairwise(token_offsets[offsets])
            )


def unpack_ids(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `Encoder.packed_ids` into flat token ids and per-text offsets."""
    data, offsets = to_byte_buffer(pa.array(packed, pa.large_binary()))
    return data.view(np.int32), offsets // _ID_BYTES


class Encoder:
    """Encodes batches of texts within a single task.

    Most texts use tiktoken, which is several times faster. Texts that tiktoken could encode differently fall back
    to ``tokenizers``: those with a very long word, or with a character missing from some Unicode versions.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary, self._library = vocabulary, None
        special_ids = vocabulary.special_ids
        ranks = {
            token: rank
            for rank, token in enumerate(
                vocabulary.tokens.to_numpy(zero_copy_only=False)
            )
        }
        for token in special_ids:
            del ranks[token.encode()]
        self._fast = tiktoken.Encoding(
            "",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )
        self._is_recent = np.array(
            [
                unicodedata.ucd_3_2_0.category(chr(code_point)) == "Cn"
                for code_point in range(0x10000)
            ]
        )

    def _are_unusual(self, texts: pa.Array) -> np.ndarray:
        (data, offsets), (code_points, char_offsets) = to_byte_buffer(
            texts
        ), to_code_points(texts)
        boundaries = find_word_boundaries(data, offsets)
        recent_char_indices = np.flatnonzero(
            self._is_recent.take(code_points, mode="clip")
        )
        needs_fallback = np.full(len(texts), not self._vocabulary.merges_by_id)
        needs_fallback[
            np.searchsorted(
                offsets,
                boundaries[:-1][np.diff(boundaries) > _MAX_FAST_PATH_WORD_BYTES],
                side="right",
            )
            - 1
        ] = True
        needs_fallback[
            np.searchsorted(char_offsets, recent_char_indices, side="right") - 1
        ] = True
        return needs_fallback

    def _ids(self, text: str, needs_fallback: bool) -> np.ndarray:
        if not needs_fallback:
            return self._fast.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        self._library = self._library or Tokenizer.from_str(self._vocabulary.definition)
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.int32
        )

    def packed_ids(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as packed 32-bit integers."""
        flagged_texts = zip(
            texts.to_numpy(zero_copy_only=False), self._are_unusual(texts).tolist()
        )
        return [self._ids(*args).tobytes() for args in flagged_texts]

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a byte buffer of texts into flat token ids and per-text offsets."""
        return unpack_ids(self.packed_ids(to_string_array(data, offsets)))


def _is_tiktoken_compatible(
    tokenizer: Tokenizer, merges: list[list[str]], special_tokens: Sequence[str]
) -> bool:
    """Check that merges follow id order, each token encodes to itself and no special token is a prefix of another."""
    token_to_id = tokenizer.get_vocab()
    return (
        all(
            prev_id < next_id
            for prev_id, next_id in pairwise(
                token_to_id[left + right] for left, right in merges
            )
        )
        and all(
            len(tokenizer.model.tokenize(token)) == 1
            for token in {*token_to_id, *_CHAR_TO_BYTE} - {*special_tokens}
        )
        and not any(
            longer.startswith(shorter)
            for shorter, longer in pairwise(sorted(special_tokens))
        )
    )


def load_vocabulary(
    path: str | None = None, special_tokens: Sequence[str] = ()
) -> Vocabulary:
    """Load a tokenizer file, by default `DEFAULT_TOKENIZER_FILE` in ``$TOKENIZER_DIR``.

    Truncation and padding are disabled, and any missing ``special_tokens`` are assigned the next free ids.
    Results are cached, so a file is parsed again only if its content has changed.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return _read_vocabulary(
        file, hashlib.sha256(file.read_bytes()).digest(), tuple(special_tokens)
    )


@lru_cache(maxsize=4)
def _read_vocabulary(
    file: Path, _content_digest: bytes, special_tokens: tuple[str, ...]
) -> Vocabulary:
    tokenizer = Tokenizer.from_file(str(file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens(list(special_tokens))
    definition = tokenizer.to_str()
    config = json.loads(definition)
    _validate_byte_level_bpe(config)
    special_ids = {
        token.content: token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    id_to_bytes = {
        token_id: (
            token.encode()
            if token in special_ids
            else bytes(map(_CHAR_TO_BYTE.get, token))
        )
        for token, token_id in tokenizer.get_vocab().items()
    }
    tokens = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        pa.binary(),
    )
    version = f"{file.stem}@{hashlib.sha256(definition.encode()).hexdigest()[:8]}"
    merges_by_id = _is_tiktoken_compatible(
        tokenizer, config["model"]["merges"], list(special_ids)
    )
    return Vocabulary(version, definition, tokens, special_ids, merges_by_id)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @portable_arrow_udf("binary")
    def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(vocabulary.decoded(id_lists), pa.binary()) for id_lists in batches
        )

    return make_valid_utf8(token_bytes(ids).cast("string"))


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in the full text, returning 0 for null or empty text."""

    @portable_arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            for text_slice in iter_text_slices(texts, SLICE_BYTES):
                yield pa.array(np.diff(encoder.encode(*to_byte_buffer(text_slice))[1]))

    return count_tokens(sanitize_text(text))
