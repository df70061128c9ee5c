"""Tokenize documents using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ebbtide.llm.corpus import broadcast_file
from ebbtide.llm.fragments import FragmentEncoder
from ebbtide.llm.ragged import to_lists

# Normalizer and pre-tokenizer pipelines for which a text can safely be split into fragments:
# byte-level BPE, and lowercase BPE with end-of-word markers.
_SPLIT_SAFE_PIPELINES = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)

# The pipelines above map each of these letters independently and never split a run of them.
_LATIN_LETTERS = [chr(code) for code in range(0x250) if chr(code).isalpha()]


class DocumentTokenizer:
    """Encodes full texts without special tokens and appends ``end_id`` to each.

    Special token strings in the input are encoded as plain text. Truncation and padding are
    disabled regardless of the tokenizer file. Created on the driver and used on the executors.
    """

    def __init__(self, definition, end_id: int, n_ids: int, may_cut: bool):
        self._definition = definition
        self._may_cut = may_cut
        self.end_id = end_id
        self.n_ids = n_ids

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document ids, token ids and token offsets in chunks of bounded size."""
        for doc_ids, ids, offsets in self._encoder().encode_batches(batches):
            terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
                "<u4", copy=False
            )
            yield doc_ids, terminated_ids, offsets + np.arange(len(offsets))

    def _encoder(self) -> FragmentEncoder:
        # Each Spark task gets a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        char_mapping = _get_char_mapping(tokenizer) if self._may_cut else {}
        letters = "".join(map(chr, char_mapping)).replace(" ", "")
        is_plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        tokenize_word = tokenizer.model.tokenize

        def encode_string(string: str) -> list[int]:
            # Fast path: plain words skip normalization and pre-tokenization, which dominate runtime.
            if is_plain_word(string):
                return [
                    token.id for token in tokenize_word(string.translate(char_mapping))
                ]
            return tokenizer.encode_batch_fast([string], add_special_tokens=False)[
                0
            ].ids

        def encode(strings: list[str]) -> pa.Array:
            ids, offsets = array("i"), [0]
            for string in strings:
                ids.fromlist(encode_string(string))
                offsets.append(len(ids))
            return to_lists(np.array(ids, np.int32), np.array(offsets))

        return FragmentEncoder(encode, self._may_cut)


def load_tokenizer(spark: SparkSession, path: str, end_id: int) -> DocumentTokenizer:
    """Read a local tokenizer file and broadcast it."""
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"{end_id} cannot be a token id")
    definition = broadcast_file(spark, path)
    config = json.loads(definition.value)
    steps = _get_pipeline_steps(config["normalizer"]) + _get_pipeline_steps(
        config["pre_tokenizer"]
    )
    is_split_safe = steps in _SPLIT_SAFE_PIPELINES and all(
        token["special"] for token in config["added_tokens"]
    )
    max_token_id = max(
        end_id, *Tokenizer.from_buffer(definition.value).get_vocab().values()
    )
    return DocumentTokenizer(definition, end_id, max_token_id + 1, is_split_safe)


def _get_char_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter and the leading space to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    pieces_by_code = {ord(letter): pre_tokenize(letter) for letter in _LATIN_LETTERS}
    space_mapping = {ord(" "): pre_tokenize(" a")[0].removesuffix("a")}
    return {
        code: pieces[0] for code, pieces in pieces_by_code.items() if len(pieces) == 1
    } | space_mapping


def _get_pipeline_steps(component: dict | None) -> list[dict]:
    """Flatten a normalizer or pre-tokenizer into steps, dropping the offset-only setting."""
    if component is None:
        return []
    if component["type"] == "Sequence":
        children = component.get("normalizers") or component.get("pretokenizers") or []
        return [step for child in children for step in _get_pipeline_steps(child)]
    return [
        {name: value for name, value in component.items() if name != "trim_offsets"}
    ]
