"""Token ids of whole texts under a byte-pair vocabulary that drops white space, one word at a time.

Such a tokenizer treats the words of a text alone, so each different word is
encoded once per worker and looked up from then on.  Words are cut out of a
whole column at once.  Words of Latin letters, digits and ASCII signs are cut
further, as the tokenizer would, and go straight to its merge model; all others
go through the whole tokenizer.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from groupcast.llm.text import SPACES, text_bytes

#: Words that a worker remembers.
REMEMBERED = 2_000_000

#: Kinds of bytes: white space, letters, digits, other signs, and those that only the whole tokenizer can judge:
#: apostrophes (short forms), bars (special tokens), control characters and most of what lies beyond ASCII.
SPACE, LETTER, DIGIT, SIGN, JUDGED = range(5)
KINDS = np.full(256, JUDGED, np.uint8)
KINDS[0x21:0x7F] = SIGN
KINDS[[*b"0123456789"]] = DIGIT
KINDS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = LETTER
KINDS[[*b"'|"]] = JUDGED
# Bytes of the letters U+00C0 to U+024F; other characters have another first byte.
KINDS[0x80:0xC0] = KINDS[0xC3:0xCA] = LETTER
KINDS[SPACES] = SPACE
#: Pieces that were cut as the tokenizer would; the capital I with a dot becomes two characters, of which one is no letter.
CUT = re.compile("[!-&(-{}~À-ÖØ-öø-\u012f\u0131-\u024f]+")
#: Characters that stand for bytes in byte-level vocabularies: 33 to 126, 161 to 172 and 174 to 255 are themselves, the others follow from 256 on.
VISIBLE = {byte: 256 + at for at, byte in enumerate([*range(33), *range(127, 161), 173])}
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def cut(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts, and the n + 1 positions where each text's pieces begin.

    A piece is a whole word, or a run of letters, a digit or a run of signs of a plain word.  ASCII letters of plain words become small.
    """
    kinds = KINDS[data]
    # The signs of multiplication and division stand among those letters.
    kinds[1:][(data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))] = JUDGED
    solid = kinds != SPACE
    new = np.ones(len(data), bool)
    new[1:] = ~solid[:-1]
    new[bounds[bounds < len(data)]] = True
    words = np.flatnonzero(new & solid)
    new[1:] |= kinds[1:] != kinds[:-1]
    new |= kinds == DIGIT
    new &= solid
    letters = LOWER[data]
    # Words that only the whole tokenizer can judge stay whole and as they are.
    judged = np.unique(np.searchsorted(words, np.flatnonzero(kinds == JUDGED), "right") - 1)
    if len(judged):
        lengths = np.append(words, len(data))[judged + 1] - words[judged]
        inside = np.arange(lengths.sum()) + np.repeat(words[judged] - np.cumsum(lengths) + lengths, lengths)
        letters[inside] = data[inside]
        new[inside] = False
        new[words[judged]] = True
    # Without the white space the pieces lie side by side.
    letters = letters[solid]
    offsets = np.append(np.flatnonzero(new[solid]), len(letters)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return pieces, np.searchsorted(np.flatnonzero(new), bounds)


class Pieces(dict):
    """Ids of each piece as 32-bit integers, found at its first use."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        if CUT.fullmatch(piece):
            ids = [token.id for token in self.model.tokenize(piece if piece.isascii() else piece.lower().encode().decode("latin-1").translate(VISIBLE))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = found = array("I", ids).tobytes()
        return found


class WordTokens:
    """Encodes columns of texts like the tokenizer in the JSON text ``content``, without its special tokens."""

    def __init__(self, content: str):
        made = json.loads(content)
        normal = {step["type"] for step in (made["normalizer"] or {}).get("normalizers", [])}
        if made["model"]["type"] != "BPE" or not {"Replace", "Lowercase"} <= normal or made["pre_tokenizer"]["pretokenizers"][0].get("behavior") != "Removed":
            raise ValueError("the tokenizer must drop white space, use lower case and have a byte-pair model")
        tokenizer = Tokenizer.from_str(content)
        tokenizer.no_truncation()
        self.pieces = Pieces(tokenizer)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text followed by ``end``, and the n + 1 positions where the texts begin."""
        pieces, first = cut(*text_bytes(texts))
        coded = pieces.dictionary_encode()
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        ids = list(map(self.pieces.__getitem__, coded.dictionary.to_pylist()))
        ids.append(array("I", [end]).tobytes())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        # The last piece is the end of a text.
        chosen = np.insert(coded.indices.to_numpy(), first[1:], len(ids) - 1)
        counts = lengths[chosen]
        begins = np.concatenate([[0], np.cumsum(counts)])
        starts = np.cumsum(lengths) - lengths
        found = flat[np.arange(begins[-1]) + np.repeat(starts[chosen] - begins[:-1], counts)]
        return found, begins[first + np.arange(len(first))]


@lru_cache(1)
def word_tokens(content: str) -> WordTokens:
    return WordTokens(content)
