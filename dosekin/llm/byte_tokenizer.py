"""Batch text tokenization with a Hugging Face ``tokenizers`` vocabulary."""

import json
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dosekin.llm.batches import Batches, chunks, flatten_bytes, offsets_of
from dosekin.llm.segments import (
    byte_pair_flags,
    encode_by_segments,
    pack_ids,
    pack_lists,
    unpack_ids,
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_INPUT = 256


class TextEncoder:
    """Encode text to the same token IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    The tokenizer file is read on the driver and sent to the executors. For a plain byte-level BPE,
    only distinct words are tokenized; any other tokenizer is applied to the full texts.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text("utf-8")
        self.n_ids = max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        config = json.loads(self._definition)
        self._by_word = _is_plain_byte_level(config)
        if not self._by_word:
            return
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        byte_lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        byte_lengths |= {
            token_id: len(content) for token_id, content in added_tokens.items()
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int32)

        # The pre-tokenizer regex always splits after a run of letters and before a word's leading space.
        self._ends_letters = np.zeros((256, 256), bool)
        letters = list(string.ascii_letters.encode())
        self._ends_letters[letters, :0x80] = True
        self._ends_letters[:, letters] = False
        self._starts_word = np.arange(256) > 0x20
        self._starts_word[list(WIDE_SPACE_LEADS)] = False
        for content in added_tokens.values():
            self._starts_word[content[0]] = False
            self._ends_letters[list(content[:-1]), list(content[1:])] = False

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield small record batches, each with the token IDs of its ``text`` column as values and offsets."""
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)

        def ids_of(
            inputs: list, is_pretokenized: bool
        ) -> tuple[np.ndarray, np.ndarray]:
            encodings = tokenizer.encode_batch_fast(
                inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
            )
            return unpack_ids(pack_lists([encoding.ids for encoding in encodings]))

        def encode_segments(segments: pa.Array) -> pa.Array:
            words = segments.to_numpy(zero_copy_only=False).tolist()
            inputs = [
                words[start : start + _WORDS_PER_INPUT]
                for start in range(0, len(words), _WORDS_PER_INPUT)
            ]
            token_ids, _ = ids_of(inputs, is_pretokenized=True)
            return pack_ids(
                token_ids,
                np.searchsorted(
                    offsets_of(self._token_bytes[token_ids]), flatten_bytes(segments)[1]
                ),
            )

        if self._by_word:
            yield from encode_by_segments(
                batches, lambda texts: texts, self._find_cuts, encode_segments
            )
        else:
            for chunk in chunks(batches, "text"):
                yield chunk, *ids_of(
                    chunk["text"].fill_null("").to_pylist(), is_pretokenized=False
                )

    def _find_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts_word = np.append(self._starts_word.take(data), False)
        starts_word[offsets] = False
        return byte_pair_flags(data, self._ends_letters) | (
            (data == 0x20) & starts_word[1:]
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer preserves the input bytes exactly and encodes each word independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(map(config.get, ["normalizer", "truncation", "padding"]))
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )
