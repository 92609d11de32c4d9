"""A byte-level BPE tokenizer with end-of-word suffixes, run in two stages so its input can be split anywhere.

Each text is first converted to a *stream*: the bytes of its normalised pre-tokens, each followed by a space.
BPE merging can then start and stop at any byte, and the resulting tokens reproduce the stream exactly.
Both stages run once per distinct word in a batch.
"""

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from broadsheet.llm.words import Words, to_list_array, counts_to_offsets

# Bytes that never occur in UTF-8: one per special token, and one to terminate a stream that was split mid-word.
_SPECIAL_BYTES = range(0xF5, 0xFF)
_SEPARATOR_BYTE = b"\xff"
# Printable Latin-1 is already normalised, and all Unicode versions classify it the same way.
_PLAIN_WORD = r"^[\x21-\x7E\xA1-\xFF]*$"


def _build_byte_alphabet() -> str:
    """Map each byte to a character: itself if printable and not a space, otherwise the next unused one from U+0100."""
    unused = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 32 else next(unused))
        for byte in range(256)
    )


_ALPHABET = _build_byte_alphabet()
_STREAM_CODE_POINTS = np.array(
    [32 if byte == 32 else ord(char) for byte, char in enumerate(_ALPHABET)], "<u2"
)


@dataclass(frozen=True)
class WordEndCodec:
    """A tokenizer in two stages: ``splitter`` normalises and pre-tokenizes, and ``merger`` applies the BPE model."""

    splitter: Tokenizer
    merger: Tokenizer
    specials: dict[str, bytes]
    # Indexed by token id: the token's vocabulary string and its bytes in the stream.
    spellings: pa.Array
    stretches: pa.Array

    @classmethod
    def from_json(cls, tokenizer_json: str) -> "WordEndCodec":
        """Build a codec from a ``tokenizers`` JSON string. Raises ``ValueError`` for unsupported tokenizer types."""
        tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        _validate_tokenizer_spec(spec)
        suffix = spec["model"]["end_of_word_suffix"]
        vocab_size = tokenizer.get_vocab_size()
        special_tokens = {
            token["content"]: bytes([byte])
            for token, byte in zip(spec["added_tokens"], _SPECIAL_BYTES)
        }
        placeholders = {
            token: _ALPHABET[marker[0]] + suffix
            for token, marker in special_tokens.items()
        }

        splitter = Tokenizer(models.BPE())
        splitter.normalizer, splitter.pre_tokenizer = (
            tokenizer.normalizer,
            tokenizer.pre_tokenizer[0],
        )
        vocabulary = spec["model"]["vocab"] | {
            _ALPHABET[_SEPARATOR_BYTE[0]] + suffix: vocab_size
        }
        vocabulary |= {
            placeholder: tokenizer.token_to_id(token)
            for token, placeholder in placeholders.items()
        }
        merger = Tokenizer(
            models.BPE(
                vocabulary,
                list(map(tuple, spec["model"]["merges"])),
                end_of_word_suffix=suffix,
            )
        )
        merger.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")

        token_strings = [
            tokenizer.id_to_token(token_id) for token_id in range(vocab_size)
        ]
        char_to_byte = {ord(char): byte for byte, char in enumerate(_ALPHABET)}
        stream_tokens = [
            placeholders.get(token, token).replace(suffix, " ")
            for token in token_strings
        ]
        token_bytes = [
            token.translate(char_to_byte).encode("latin-1") for token in stream_tokens
        ]
        return cls(
            splitter,
            merger,
            special_tokens,
            pa.array(token_strings),
            pa.array(token_bytes),
        )

    def streams(self, texts: pa.Array) -> pa.BinaryArray:
        """Normalise and pre-tokenize each text into a byte stream."""
        words = Words.split(texts)
        is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD)
        for token in self.specials:
            is_plain = pc.and_not(is_plain, pc.match_substring(words.vocabulary, token))

        lowercased = pc.utf8_lower(words.vocabulary)
        needs_split = pc.and_not(is_plain, pc.utf8_is_alpha(lowercased))
        pattern = json.loads(self.splitter.to_str())["pre_tokenizer"]["pattern"][
            "Regex"
        ]
        pretokens = pc.replace_substring_regex(
            lowercased.filter(needs_split), pattern, r"\0 "
        )
        word_streams = pc.replace_with_mask(
            pc.binary_join_element_wise(lowercased, "", " "), needs_split, pretokens
        ).cast(pa.binary())

        needs_fallback = pc.invert(is_plain)
        fallback = pa.array(
            map(
                self._stream_of_word,
                words.vocabulary.filter(needs_fallback).to_pylist(),
            ),
            pa.binary(),
        )
        word_streams = pc.replace_with_mask(word_streams, needs_fallback, fallback)
        return pc.binary_join(
            to_list_array(word_streams.take(words.codes), words.offsets), b""
        )

    def merge(self, streams: pa.BinaryArray) -> pa.ListArray:
        """Encode each stream or stream chunk independently into token ids."""
        pretokens = Words.of_lists(
            pc.split_pattern(
                pc.binary_join_element_wise(streams, b"", _SEPARATOR_BYTE), b" "
            )
        )
        ids = self._merged(
            pc.binary_join(
                to_list_array(pretokens.vocabulary, [0, len(pretokens.vocabulary)]),
                b" ",
            )[0].as_py()
        )
        is_token = ids < len(self.stretches)
        ends_pretoken = np.append(
            pc.ends_with(self.stretches, " ").to_numpy(zero_copy_only=False), True
        )[ids]
        return pretokens.expand(
            to_list_array(
                ids[is_token],
                counts_to_offsets(is_token)[np.append(True, ends_pretoken)],
            )
        )

    def concatenate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Combine the token ids of two adjacent stream chunks that were encoded independently.

        A window of tokens around the boundary is re-encoded, doubling in size until its outermost tokens are
        unchanged. This is exact: a sequence is a valid encoding if and only if every adjacent token pair is the
        encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
        """
        radius = 1
        while True:
            old_ids = np.concatenate([left[-radius:], right[:radius]])
            new_ids = self._merged(
                b"".join(self.stretches.take(old_ids).to_pylist()) + _SEPARATOR_BYTE
            )[:-1]
            if (radius >= len(left) or new_ids[0] == old_ids[0]) and (
                radius >= len(right) or new_ids[-1] == old_ids[-1]
            ):
                return np.concatenate([left[:-radius], new_ids, right[radius:]])
            radius *= 2

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Convert each list of token ids to a space-separated string of tokens."""
        return pc.binary_join(self._looked_up(self.spellings, ids), " ")

    def restore(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to normalised text, with one space between pre-tokens."""

        def decode_stream(stream: bytes) -> str:
            for token, marker in self.specials.items():
                stream = stream.replace(marker, token.encode())
            return stream.removesuffix(b" ").decode(errors="replace")

        return pa.array(
            map(
                decode_stream,
                pc.binary_join(self._looked_up(self.stretches, ids), b"").to_pylist(),
            ),
            pa.string(),
        )

    def _stream_of_word(self, word: str) -> bytes:
        pretokens = []
        for part in (
            re.split(f"({'|'.join(map(re.escape, self.specials))})", word)
            if self.specials
            else [word]
        ):
            if part in self.specials:
                pretokens.append(self.specials[part])
            else:
                splits = self.splitter.pre_tokenizer.pre_tokenize_str(
                    self.splitter.normalizer.normalize_str(part)
                )
                pretokens += [pretoken.encode() for pretoken, _ in splits]
        return b" ".join([*pretokens, b""])

    def _merged(self, stream: bytes) -> np.ndarray:
        chars = (
            _STREAM_CODE_POINTS[np.frombuffer(stream, np.uint8)]
            .tobytes()
            .decode("utf-16-le")
        )
        return np.array(self.merger.encode_batch_fast([chars])[0].ids, np.int32)

    @staticmethod
    def _looked_up(table: pa.Array, id_lists: pa.ListArray) -> pa.ListArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(table))
        return to_list_array(
            table.take(ids[is_valid]),
            counts_to_offsets(is_valid)[
                counts_to_offsets(id_lists.value_lengths().to_numpy())
            ],
        )


def _validate_tokenizer_spec(spec: dict) -> None:
    normalizer_types = [
        step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
    ]
    pre_tokenizer_types = [
        step["type"] for step in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    if (
        not spec["model"].get("end_of_word_suffix")
        or normalizer_types != ["NFC", "Replace", "Lowercase"]
        or pre_tokenizer_types != ["Split", "ByteLevel"]
        or len(spec["added_tokens"]) > len(_SPECIAL_BYTES)
    ):
        raise ValueError(
            "Expected a byte-level BPE that lower-cases, drops white space and marks the ends of words."
        )
