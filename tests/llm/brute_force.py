"""Naive reference implementations of the corpus operators, processing one document at a time."""

import base64
import hashlib
import math
import re
import string
from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from ebbtide.llm.corpus import vocabulary_path
from ebbtide.llm.fragments import SPLIT_PATTERN

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = lowercase_words(text)
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def links(
    shingle_sets: dict[int, frozenset], percent: int = 75
) -> set[tuple[int, int]]:
    return {
        (left, right)
        for left, right in combinations(sorted(shingle_sets), 2)
        if shingle_sets[left]
        and 100 * len(shingle_sets[left] & shingle_sets[right])
        >= percent * len(shingle_sets[left] | shingle_sets[right])
    }


def components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for left, right in unmerged_edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def quality_counts(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def train_word_model(training_texts):
    """Train a unigram model with add-one smoothing and return its scoring function.

    The function maps a text to (token count, in-vocabulary token count, training token count,
    log10 probability).
    """
    counts = Counter(
        token for text in training_texts for token in (*lowercase_words(text), None)
    )
    total = counts.total()

    def score(text: str | None) -> tuple[int, int, int, float]:
        token_counts = [counts[token] for token in (*lowercase_words(text), None)]
        log_prob = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return (
            len(token_counts),
            sum(count > 0 for count in token_counts),
            total,
            log_prob,
        )

    return score


@cache
def load_tiktoken_encoder(
    name: str = "byte_bpe_50k.tiktoken", pattern: str = SPLIT_PATTERN
):
    lines = Path(vocabulary_path(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@cache
def load_huggingface_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
