"""Token ids of texts from a public tokenizer file, computed inside tasks.

``load(path)`` opens a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file once per Python
worker. Byte-level BPE files with the standard split pattern are handed to tiktoken, which
gives the same ids several times faster; every other file goes through its own library.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np

# The published split pattern of this family of byte-level vocabularies, in its possessive form.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

_BREAK = re.compile(r"(?<=\S)[ \n\t\r]")


def default_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as U+0100 onwards."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _byte_level(spec: dict):
    """A tiktoken encoding equal to the byte-level BPE in ``spec``, or None if it has other rules."""
    import tiktoken

    model, pre = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
             and not pre.get("add_prefix_space") and not spec.get("normalizer")
             and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")))
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", [])):
        return None
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if any(a >= b for a, b in zip(ids, ids[1:])):
        return None
    symbol = _byte_of_symbol()
    ranks = {bytes(symbol[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Tokenizer:
    """``ids(text)``: the ids without begin, end or other added tokens, as unsigned 32-bit integers.

    tiktoken gives up on white space of several hundred thousand characters in a row; such texts are
    encoded by the file's own library.
    """

    def __init__(self, path: str):
        self._path, self._fast = path, None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._slow = lambda text: model.encode(text, num_threads=1)
            self._batch = self._slow
            return
        with open(path, encoding="utf-8") as f:
            self._fast = _byte_level(json.load(f))
        if self._fast is not None:
            self._batch = lambda texts: self._fast.encode_batch(texts, num_threads=1, allowed_special="all")
        else:
            self._batch = lambda texts: [e.ids for e in self._library.encode_batch(texts, add_special_tokens=False)]

    @functools.cached_property
    def _library(self):
        from tokenizers import Tokenizer as Library

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        library = Library.from_file(self._path)
        library.no_truncation()
        library.no_padding()
        return library

    def _slow(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def ids(self, text: str) -> np.ndarray:
        if self._fast is not None:
            try:
                return self._fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                pass
        return np.asarray(self._slow(text), dtype=np.uint32)

    def counts(self, texts: list[str]) -> list[int]:
        """The number of ids of each text, from one batch call of the library."""
        try:
            return [len(ids) for ids in self._batch(texts)]
        except ValueError:
            return [len(self.ids(text)) for text in texts]

    def parts(self, text: str, size: int) -> Iterator[str]:
        """``text`` in parts of about ``size`` characters whose ids add up to those of the whole.

        Byte-level splitting always starts a new token at a white-space character that follows
        a non-white-space one, so a text may be cut there. Texts for other tokenizers stay whole.
        """
        start = 0
        while self._fast is not None and len(text) - start > size:
            cut = _BREAK.search(text, start + size)
            if cut is None:
                break
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]


@functools.lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    return Tokenizer(path)
