"""Token ids of texts from a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np

# How this vocabulary splits text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256


def tokenizer_dir() -> str:
    """Folder of the vocabulary files, named by TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


def load_encoder(folder: str) -> Callable[[str], np.ndarray]:
    """Encoder for ``byte_bpe_50k``: text to an array of 32-bit ids.

    The ids are those of ``byte_bpe_50k.json`` without added special tokens;
    the rank file of the same vocabulary encodes several times faster.
    """
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: END_OF_TEXT_ID})

    def encode(text: str) -> np.ndarray:
        return np.asarray(encoding.encode(text, allowed_special="all"), dtype="<u4")

    return encode


# Runs of letters and of marks, which this vocabulary never joins. Words with
# anything else, such as digits, apostrophes or special tokens, are encoded whole.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:;=>?@\[-`{-~"
_PLAIN = re.compile(f"[{_LETTERS}{_MARKS}\n]*")
_RUN = re.compile(f"[{_LETTERS}]+|[{_MARKS}]+")


def _byte_letters() -> dict[int, str]:
    """Accented letters as byte-level vocabularies write their bytes: printable
    bytes as the character of that number, the others from number 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    names = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return {c: "".join(names[b] for b in chr(c).encode()) for c in range(192, 256)}


class WordEncoder:
    """Encodes texts with ``word_bpe_49k.json``, without added special tokens.

    No token of this vocabulary reaches across a space, so stretches between
    spaces are encoded once and looked up from then on. What is remembered is
    dropped when it grows beyond ``remembered`` ids.
    """

    def __init__(self, folder: str, remembered: int = 1 << 22):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.runs = _Numbers(), {}
        self.ids, self.ends = _Column(np.uint32), _Column(np.int64)
        self.ends.extend([0])

    def _run(self, run: str) -> tuple[int, ...]:
        low = run.lower()
        if low not in self.runs:
            self.runs[low] = tuple([token.id for token in self.tokenize(low.translate(self.letters))])
        return self.runs[low]

    def _learn(self, words: list[str]) -> None:
        found = [[i for run in _RUN.findall(w) for i in self._run(run)] if _PLAIN.fullmatch(w) else None for w in words]
        other = [i for i, ids in enumerate(found) if ids is None]
        if other:
            whole = self.tokenizer.encode([words[i] for i in other], is_pretokenized=True, add_special_tokens=False)
            for i in other:
                found[i] = []
            for number, token in zip(whole.word_ids, whole.ids):
                found[other[number]].append(token)
        self.ends.extend(self.ids.size + np.cumsum([len(ids) for ids in found]))
        self.ids.extend([i for ids in found for i in ids])

    def __call__(self, text: str, part: int = 1 << 20) -> np.ndarray:
        out, start = [np.zeros(0, np.uint32)], 0
        while start < len(text):
            end = text.find(" ", start + part)
            end = end if end >= 0 else len(text)
            if self.ids.size > self.remembered:
                self._forget()
            words = text[start:end].split(" ")
            which = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
            if self.numbers.new:
                self._learn(self.numbers.new)
                self.numbers.new = []
            first = self.ends.values[which]
            n = self.ends.values[which + 1] - first
            before = np.cumsum(n) - n
            out.append(self.ids.values[np.repeat(first - before, n) + np.arange(n.sum())])
            start = end
        return np.concatenate(out)


class _Column:
    """An array that grows at its end."""

    def __init__(self, kind: type):
        self.values, self.size = np.zeros(1024, kind), 0

    def extend(self, more) -> None:
        end = self.size + len(more)
        if end > len(self.values):
            self.values = np.concatenate([self.values, np.zeros(end, self.values.dtype)])
        self.values[self.size:end] = more
        self.size = end


class _Numbers(dict):
    """Numbers keys in order of appearance and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        self.new.append(key)
        return number
