"""Token ids of whole texts, with each distinct piece encoded once per Python worker."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Distinct pieces whose ids a worker keeps; pieces that it meets later are encoded again in each step.
KEPT_PIECES = 300_000
#: Bytes of text to encode at once: in larger steps fewer pieces are looked up, but they take more memory.
STEP_BYTES = 1 << 22
#: New words that go to the library as one text.
WORDS = 20


def _flags(size: int, true: Iterable[int]) -> np.ndarray:
    flags = np.zeros(size, bool)
    flags[list(true)] = True
    return flags


def _pairs(chars: Iterable[str], at: int) -> np.ndarray:
    """Flags of the two bytes from ``at`` on in each character's UTF-8."""
    return _flags(1 << 16, (int.from_bytes(x.encode()[at:][:2]) for x in chars))


_WHITE = [x for x in map(chr, range(0x80, 0x3001)) if x.isspace()]
_WHITE_BEGINS, _WHITE_ENDS = _pairs(_WHITE, 0), _pairs(_WHITE, -2)
_GAP = _flags(256, b" \n").tobytes()
_ASCII_LETTER = _flags(256, (x for x in range(128) if chr(x).isalpha()))
#: Of two bytes, except \u0130, whose small form has a mark of its own.
_LETTER = _pairs((x for x in map(chr, range(0xC0, 0x800)) if x.isalpha() and x.lower().isalpha()), 0)
#: Without |, which follows a letter in <|endoftext|>.
_MARK = _flags(256, b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{}~").tobytes()

_encoders: dict[int, Encoder] = {}


def breaks(data: np.ndarray) -> np.ndarray:
    """Whether a new piece begins at each byte of UTF-8, and at its end.

    That is before a space, and before and after a line feed, if it stands alone
    between other characters than white space; and where a mark follows a letter.
    Before some characters that share their first bytes with white space, a
    break is left out.
    """
    near = np.zeros(len(data) + 4, np.uint8)
    near[2:-2] = data

    def places(table: bytes) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(data.tobytes().translate(table), bool)) + 2

    def pair(at: np.ndarray) -> np.ndarray:
        return near[at].astype(np.uint16) << 8 | near[at + 1]

    found = np.zeros(len(data) + 1, bool)
    gap = places(_GAP)
    gap = gap[(near[gap - 1] > 32) & (near[gap + 1] > 32) & ~_WHITE_ENDS[pair(gap - 2)] & ~_WHITE_BEGINS[pair(gap + 1)]]
    found[gap - 2] = True
    found[gap[near[gap] == 10] - 1] = True
    mark = places(_MARK)
    found[mark[_ASCII_LETTER[near[mark - 1]] | _LETTER[pair(mark - 2)]] - 2] = True
    return found


class Encoder:
    """Encodes texts as bytes of little-endian unsigned 32-bit ids.

    ``tokenizer`` is a tokenizer file's content, so that executors need no file.
    It must split texts at all :func:`breaks`, as byte-level and word-level
    BPE do; ids are then those of the library over the whole text.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[bytes, bytes] = {}
        self.suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        #: Ids that end a word, or that begin one where words have no suffix.
        self.edge = _flags(max(vocabulary.values()) + 1, (i for x, i in vocabulary.items() if (x.endswith(self.suffix) if self.suffix else x[0] == "\u0120")))

    def encode(self, pieces: list[str]) -> list[bytes]:
        codes = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in codes]

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters, each with a space before it; without those that the library splits further."""
        groups = [words[i:i + WORDS] for i in range(0, len(words), WORDS)]
        found = {}
        for group, ids in zip(groups, self.encode(["".join(x) for x in groups])):
            edges = np.flatnonzero(self.edge[np.frombuffer(ids, np.uint32)])
            if len(edges) == len(group):
                cuts = [0, *(4 * edges + 4).tolist()] if self.suffix else [*(4 * edges).tolist(), len(ids)]
                found.update(zip(group, map(ids.__getitem__, map(slice, cuts, cuts[1:]))))
        return found

    def look_up(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of distinct pieces."""
        ids = list(map(self.known.get, pieces))
        places = [i for i, x in enumerate(ids) if x is None]
        new = [pieces[i].decode() for i in places]
        found = self.encode_words([x for x in new if x[0] == " " and x[1:].isalpha()])
        rest = [x for x in new if x not in found]
        found.update(zip(rest, self.encode(rest)))
        for i, x in zip(places, new):
            ids[i] = found[x]
        if len(self.known) < KEPT_PIECES:
            self.known.update((pieces[i], ids[i]) for i in places[:KEPT_PIECES - len(self.known)])
        return ids

    def __call__(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids of each text; a null text counts as empty."""
        if not len(texts):
            return []
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "").cast(pa.string())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        begins = breaks(data)
        begins[ends] = True
        begins = np.flatnonzero(begins).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(begins) - 1, [None, pa.py_buffer(begins), pa.py_buffer(data)]).dictionary_encode()
        _, places, ids = pa.array(self.look_up(pieces.dictionary.to_pylist()), pa.large_binary()).take(pieces.indices).buffers()
        places = np.frombuffer(places, np.int64)[np.searchsorted(begins, ends)].tolist()
        ids = memoryview(ids or b"")
        return [bytes(ids[a:b]) for a, b in zip(places, places[1:])]


def encoder(tokenizer: str) -> Encoder:
    """The worker's encoder for a tokenizer file's content, kept between tasks."""
    key = hash(tokenizer)
    if key not in _encoders:
        _encoders[key] = Encoder(tokenizer)
    return _encoders[key]


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
