"""Token ids of texts from a public byte-level vocabulary, on the executors.

The vocabulary file is read once by the Spark driver and broadcast (a few
megabytes), so executors need no copy of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import islice

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

WORDS_KEPT = 600_000


class WordMemo(dict):
    """Ids of words, kept as bytes. ``learn`` gives those of new words."""

    def __init__(self, learn: Callable[[list[str]], list[bytes]], most: int = WORDS_KEPT) -> None:
        self._learn, self._most = learn, most
        self._missing: set[str] = set()

    def __missing__(self, word: str) -> str:
        self._missing.add(word)
        return word

    def look_up(self, texts: Iterable[list[str]]) -> list[bytes]:
        """The joined ids of each list of words."""
        found = [list(map(self.__getitem__, words)) for words in texts]
        missing, self._missing = list(self._missing), set()
        new = dict(zip(missing, self._learn(missing))) if missing else {}
        ids = [b"".join([p if p.__class__ is bytes else new[p] for p in parts]) for parts in found]
        self.update(new)
        if len(self) > self._most:  # the words met first are the common ones
            for word in list(islice(self, self._most * 3 // 4, None)):
                del self[word]
        return ids


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The text of a ``tokenizers`` JSON file, for :func:`encoder`."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class Encoder:
    """Encodes texts word by word and remembers common words.

    For byte-level vocabularies whose splitter starts a new piece at a white
    space character before a word, as GPT-2's does: the ids of a text are then
    those of its words, each with the character before it. Ids come as
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        size = self._tokenizer.get_vocab_size()
        self._bytes = np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(size)])
        self._memo = WordMemo(self._learn)
        self._line_end = len(self._encode("\n"))

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> list[bytes]:
        """Encode words as one text and cut its ids where their bytes end."""
        spelled = [w if w[0] == "\n" else " " + w for w in words]
        ids = self._encode("".join(spelled))
        ends = np.cumsum([len(w.encode("utf-8")) for w in spelled])
        cuts = (4 * np.searchsorted(np.cumsum(self._bytes[np.frombuffer(ids, "<u4")]), ends, "right")).tolist()
        return [ids[i:j] for i, j in zip([0, *cuts], cuts)]

    def _regular(self, text: str) -> bool:
        """Whether all white space is single blanks and line ends between words."""
        return (
            text.replace("\n", "").isprintable()
            and not any(pair in text for pair in ("  ", " \n", "\n ", "\n\n", "<|"))
            and text.strip() == text != ""
        )

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. A text that spells a special token gets that token's id."""
        regular = list(map(self._regular, texts))
        split = (f"\n{t}".replace("\n", " \n").split(" ")[1:] for t, r in zip(texts, regular) if r)
        known = iter(self._memo.look_up(split))
        return [next(known)[self._line_end :] if r else self._encode(t) for t, r in zip(texts, regular)]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def encoder(vocabulary: Broadcast) -> Encoder:
    """This worker's encoder; its memory of words outlives a task."""
    return _encoder(vocabulary.value)
