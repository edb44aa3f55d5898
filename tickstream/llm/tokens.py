"""Token ids of many texts from a tokenizer file, tokenizing each distinct word once per task.

Rare words cost a byte-pair tokenizer far more than all else. For a tokenizer
that drops white space and works word by word, a text's ids are those of its
words in a row, so ids are kept by word.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORD_AND_STOP = r"(\pL)([.,;:!?]+)(\s|$)"  # most words with a stop after them are also met without one
MARK = "\x01"  # a character that texts hardly ever hold
MAX_WORDS = 600_000  # words kept by a process, about 120 MB; then it starts anew
KEEP_SECONDS = 5  # for the next task


@cache
def tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
    return Tokenizer.from_file(path)


@cache
def word_ends(path: str) -> np.ndarray:
    """For each id whether its token ends a word; never, for a tokenizer that does not tell."""
    coder = tokenizer(path)
    suffix = getattr(coder.model, "end_of_word_suffix", None)
    ends = np.zeros(max(coder.get_vocab().values()) + 1, bool)
    ends[[i for token, i in coder.get_vocab().items() if suffix and token.endswith(suffix)]] = True
    return ends


_lock = threading.Lock()
_known: dict[str, dict[str, bytes]] = {}
_users = 0


def _forget_if_idle() -> None:
    with _lock:
        if not _users:
            _known.clear()


class WordIds:
    """Ids of the words met so far, for the time of a ``with`` block.

    Only for tokenizers that split at white space, keep none of it, and part words from the stops after them.
    Tasks that follow one another in a process share the words. Spark keeps the process for other work, so they
    are forgotten soon after the last one.
    """

    def __init__(self, path: str) -> None:
        self.path = path

    def __enter__(self) -> WordIds:
        global _users
        with _lock:
            _users += 1
            self.known = _known.setdefault(self.path, {})
        return self

    def __exit__(self, *error) -> None:
        global _users
        with _lock:
            _users -= 1
        timer = threading.Timer(KEEP_SECONDS, _forget_if_idle)
        timer.daemon = True
        timer.start()

    def encode(self, texts: pa.Array | Sequence[str]) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        apart = pc.replace_substring_regex(pa.array(texts, pa.string()), WORD_AND_STOP, r"\1 \2\3")
        split = pc.ascii_split_whitespace(apart)  # the tokenizer drops other white space within a word
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, distinct))
        new = [place for place, ids in enumerate(found) if ids is None]
        self._learn([distinct[place] for place in new])
        for place in new:
            found[place] = self.known[distinct[place]]

        # Each distinct word's ids stand in ``table``, one after another; copy them to all places of the word.
        table = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        at = words.indices.to_numpy()
        taken = sizes[at]
        ends = np.r_[0, np.cumsum(taken)]
        ids = table[np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[at] - ends[:-1], taken)]
        bounds = ends[np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy())]].tolist()
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield ids[start:end].tobytes()

    def _learn(self, words: list[str]) -> None:
        """Tokenize new words, all in one text: faster by far than one by one.

        The ids of words of letters only are told apart by the ids that end a word, others by marks between them.
        """
        coder = tokenizer(self.path)

        def ids_of(text: str) -> np.ndarray:
            return np.array(coder.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

        def keep(words: list[str], ids: np.ndarray, closing: np.ndarray, marks: int) -> bool:
            ends = 4 * np.flatnonzero(closing) + 4
            if len(ends) != len(words):
                return False
            held, ends = ids.tobytes(), ends.tolist()
            self.known.update((word, held[a : b - 4 * marks]) for word, a, b in zip(words, [0, *ends], ends))
            return True

        plain = [word for word in words if word.isalpha()]
        ids = ids_of(" ".join(plain))
        others = [word for word in words if not word.isalpha()]
        if not keep(plain, ids, word_ends(self.path)[ids], 0):
            others = words
        ids = ids_of("".join(f"{word} {MARK} " for word in others))
        mark = ids_of(MARK)
        if len(mark) != 1 or not keep(others, ids, ids == mark[0], 1):  # a word holds the mark
            self.known.update((word, ids_of(word).tobytes()) for word in others)
