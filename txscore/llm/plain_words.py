"""Word-level BPE tokenizer fast path for plain words: common letters with optional trailing punctuation.

These tokenizers spend most of their time on normalisation and pre-tokenization. Both steps are predictable for plain
words, so they are vectorised with Arrow, and only the distinct pre-tokens are passed to the tokenizer's BPE model.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from txscore.llm.arrays import to_list_array, counts_to_offsets, list_sizes

_PUNCTUATION = ".,;:!?"
# Latin-1 and basic Cyrillic letters, which are unchanged by NFC and have a context-independent lowercase form.
PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+[{_PUNCTUATION}]*$"

_WORD_END = "</w>"
_PARTS_PER_CALL = 256
# The normalizers and pre-tokenizers that the fast path replaces, as serialised in a tokenizer file.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def supports_plain_word_encoding(tokenizer_json: str) -> bool:
    """Return whether the fast path produces exactly the same token ids as the tokenizer with this JSON definition."""
    config = json.loads(tokenizer_json)
    return (
        config.get("normalizer") == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and all(
            symbol + _WORD_END in config["model"]["vocab"]
            for symbol in pre_tokenizers.ByteLevel.alphabet()
        )
        and all("<" in token["content"] for token in config.get("added_tokens", ()))
    )


class PlainWordEncoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        # A byte-level model maps the unprintable bytes, in order, to code points starting at 256.
        printable = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        unprintable = [byte for byte in range(256) if byte not in printable]
        self._symbols = np.arange(256, dtype="<u2")
        self._symbols[unprintable] = 256 + np.arange(len(unprintable))
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(
            chr(self._symbols[ord(" ")])
        )
        self._word_ends = [
            token_id
            for token, token_id in self._model.get_vocab().items()
            if token.endswith(_WORD_END)
        ]

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. All words must match ``PLAIN_WORD_PATTERN``."""
        letters = pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION))
        punctuation = pc.replace_substring_regex(words, f"^[^{_PUNCTUATION}]+", "")
        pre_tokens = pc.dictionary_encode(pa.concat_arrays([letters, punctuation]))
        token_ids = self._encode_parts(pre_tokens.dictionary).take(
            pre_tokens.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        return to_list_array(
            counts_to_offsets(list_sizes(token_ids))[::2], token_ids.flatten()
        )

    def _encode_parts(self, pre_tokens: pa.Array) -> pa.ListArray:
        encoded = [np.empty(0, np.uint32)]
        for start in range(0, len(pre_tokens), _PARTS_PER_CALL):
            batch_bytes = b" ".join(
                pre_tokens.slice(start, _PARTS_PER_CALL)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            byte_level_text = (
                self._symbols[np.frombuffer(batch_bytes, np.uint8)]
                .tobytes()
                .decode("utf-16-le")
            )
            encoded.append(
                np.array(
                    self._model.encode_batch_fast([byte_level_text])[0].ids, np.uint32
                )
            )
        token_ids = np.concatenate(encoded)
        offsets = np.concatenate(
            ([0], np.flatnonzero(np.isin(token_ids, self._word_ends)) + 1)
        )
        return to_list_array(
            offsets[counts_to_offsets(pc.binary_length(pre_tokens).to_numpy() > 0)],
            token_ids,
        )
