"""Token ids of whole texts with the vocabularies of the ``tokenizers`` library.

Encoding a text from scratch costs about a microsecond a byte.  A token never reaches over a
space into the next word, so a text's ids are those of its words in a row; each
worker keeps the ids of the words it has met and asks the library for new ones only.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: New words after which a worker forgets those it hasn't met since the last such time.
KEPT_WORDS = 200_000
BATCH_CHARS = 1 << 21
#: The one letter whose lower case ends in a mark, which then joins a full stop behind it.
DOTTED = "İ"
#: New words that the library gets in one text.
LINE_WORDS = 500

_ENCODERS: dict[tuple, TextEncoder] = {}
#: A space that starts a word, and one that doesn't.
_WORD_SPACE = re.compile(r" (?=\S)")
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
#: A full stop or comma that doesn't follow a letter or digit, and a line end next to other white space.
_JOINED_MARK = re.compile(r"[.,](?<![^\W_][.,])")
_JOINED_LINE = re.compile(r"\n(?:(?<!\S\n)|(?!\S))")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file in ``folder``, by default the one $TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts to little-endian unsigned 16- or 32-bit ids.

    ``spaces`` tells whether the vocabulary's tokens carry the space before a word or drop it.
    """

    def __init__(self, vocabulary: str, spaces: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        #: How special tokens begin; a text that may hold one is encoded whole.
        self.special = {t.content[:2] for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.spaces = spaces
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.mark = "\n" if spaces else "."  # never part of a word's tokens
        (self.mark_id,) = self.tokenizer.encode(self.mark, add_special_tokens=False).ids
        #: Bytes of each id of a byte-level vocabulary, whose tokens have a character per byte.
        self.sizes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> Iterator[np.ndarray]:
        for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(e.ids, self.dtype)

    def _learn(self, words: set[str]) -> None:
        """Ask the library for the ids of ``words``, of as many as possible in one text."""
        led, plain, others = [], [], []
        for w in words:
            if self.spaces and w[:1] == " " and len(w) > 1 and not w[1].isspace():
                led.append(w)
            elif w.isalpha() and w.lower().isalpha():  # a letter's lower case may end in a mark
                plain.append(w)
            else:
                others.append(w)
        lines = [led[i : i + LINE_WORDS] for i in range(0, len(led), LINE_WORDS)]
        for line, ids in zip(lines, self._encoded(["".join(line) for line in lines])):
            # a space starts a token, so words in a row keep their ids; their bytes tell where each ends
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(list(map(len, map(str.encode, line))))) + 1
            self._keep(line, ids, [0, *ends.tolist()], 0)
        lines = [plain[i : i + LINE_WORDS] for i in range(0, len(plain), LINE_WORDS)]
        for line, ids in zip(lines, self._encoded([self.mark.join([*line, ""]) for line in lines])):
            ends = np.flatnonzero(ids == self.mark_id).tolist()
            if len(ends) == len(line):
                self._keep(line, ids, [-1, *ends], 1)
            else:  # letters that are none to the library
                others += line
        self.known.update(zip(others, (ids.tobytes() for ids in self._encoded(others))))

    def _keep(self, line: list[str], ids: np.ndarray, ends: list[int], mark: int) -> None:
        """Note the ids of each word of a line, given where they end; ``mark`` ids part two words."""
        held, size = ids.tobytes(), self.dtype.itemsize
        for word, a, b in zip(line, ends, ends[1:]):
            self.known[word] = held[(a + mark) * size : b * size]

    def _special(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def _words(self, text: str) -> list[str]:
        """Parts of ``text`` whose ids in a row are those of the text."""
        if "\0" in text or self._special(text):
            return [text]
        if DOTTED not in text and not _JOINED_MARK.search(text):  # a mark after a letter or digit starts a token of its own
            text = text.replace(".", "\0.").replace(",", "\0,")
        if not self.spaces:
            return text.replace("\n", "\0").replace(" ", "\0").split("\0")
        if not _JOINED_LINE.search(text):
            text = text.replace("\n", "\0\n\0")
        return (_WORD_SPACE.sub("\0 ", text) if _LOOSE_SPACE.search(text) else text.replace(" ", "\0 ")).split("\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self._words(t) for t in texts]
        words = set().union(*split)
        if len(self.known) > KEPT_WORDS:
            self.known, self.older = {}, self.known
        new = words.difference(self.known)
        met = new.intersection(self.older)
        self.known.update(zip(met, map(self.older.__getitem__, met)))
        self._learn(new - met)
        ids = self.known.__getitem__
        return [b"".join(map(ids, w)) for w in split]


def encoder(vocabulary: str, spaces: bool) -> TextEncoder:
    key = (hash(vocabulary), spaces)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(vocabulary, spaces)
    return _ENCODERS[key]


def encoded_texts(texts: pa.Array, code: TextEncoder, end_id: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (first row, ids per text with the end id appended) for runs of whole texts; null is empty."""
    end = np.array([end_id], code.dtype).tobytes()
    row, held, chars = 0, [], 0
    for text in texts:
        held.append(text.as_py() or "")
        chars += len(held[-1])
        if chars >= BATCH_CHARS:
            yield row, [ids + end for ids in code.encode(held)]
            row, held, chars = row + len(held), [], 0
    if held:
        yield row, [ids + end for ids in code.encode(held)]


def partition_number() -> int:
    return TaskContext.get().partitionId()


def with_offsets(df: DataFrame, total: str) -> DataFrame:
    """Add ``base``: what all rows of lower ``part`` hold of the column ``total``.

    ``df`` must be a stored table.  One sum per part goes through the driver, whatever the rows.
    """
    base, bases = 0, []
    for part, n in sorted(map(tuple, df.groupBy("part").agg(F.sum(total)).collect())):
        bases.append((part, base))
        base += n
    if not bases:
        return df.withColumn("base", F.lit(0).cast("long"))
    small = df.sparkSession.createDataFrame(bases, "part int, base long")
    return df.join(F.broadcast(small), "part")
