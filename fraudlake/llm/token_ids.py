"""Token ids of whole texts from a ``tokenizers`` file, with repeated words encoded once.

Both kinds of vocabulary file used here split a text at white space before any
merge takes place, so a text's ids are the ids of its words in a row.  Encoding
each distinct word once and joining stored bytes is several times faster than
encoding every text from the start, and gives the same ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

from fraudlake.llm.common import SplitTexts, WordCache

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Marks where a text is cut into words.
CUT = "\x1f"
#: Letters that need no normalisation beyond lower case, as a character class.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Words of these characters are split here; all others by the library.
PLAIN = re.compile(f"[!-~ \\n{LETTERS}]*")
#: The split patterns of the two kinds of file, over plain words.
SPACED = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[^\\s{LETTERS}0-9]+|\\s+(?!\\S)|\\s+")
UNSPACED = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^\\s{LETTERS}0-9]+")


def byte_characters() -> dict[int, str]:
    """Byte-level files write printable bytes as themselves and the others as the characters from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_CHARACTERS = byte_characters()


def plain_pieces(word: str, keeps_space: bool) -> list[str] | None:
    """What merges never cross, in the file's characters; None if the library has to split the word."""
    if "<|" in word or not PLAIN.fullmatch(word):
        return None
    pieces = SPACED.findall(word) if keeps_space else UNSPACED.findall(word.lower())
    if word.isascii():
        return [p.replace(" ", _BYTE_CHARACTERS[32]).replace("\n", _BYTE_CHARACTERS[10]) for p in pieces] \
            if keeps_space else pieces
    return [p.encode().decode("latin-1").translate(_BYTE_CHARACTERS) for p in pieces]


class TextEncoder:
    """Texts to packed ids (little-endian unsigned 32-bit).

    ``keeps_space`` says that the vocabulary has tokens that begin with a
    space (byte-level files); otherwise white space only separates words.
    """

    def __init__(self, path: str, keeps_space: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keeps_space = keeps_space
        model = self.tokenizer.model
        self.pieces = WordCache(lambda pieces: (array("I", [t.id for t in model.tokenize(p)]).tobytes() for p in pieces))
        self.words = WordCache(self._word_ids, limit=800_000)

    def _library_ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        split = [plain_pieces(w, self.keeps_space) for w in words]
        found = self.pieces.values_of(s or [] for s in split)
        for word, pieces, ids in zip(words, split, found, strict=True):
            yield self._library_ids(word) if pieces is None else b"".join(ids)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The packed ids of each text; a missing text counts as an empty one."""
        texts, whole = pc.fill_null(texts, ""), []
        if self.keeps_space:
            # a run of spaces is split by its length, so such a text stays whole; so does one with the cut mark
            runs = pc.match_substring_regex(texts, f"  |{CUT}")
            whole = pc.indices_nonzero(runs).to_pylist()
            words = pc.split_pattern(pc.replace_substring(pc.if_else(runs, "", texts), " ", f"{CUT} "), CUT)
        else:
            words = pc.ascii_split_whitespace(texts)
        split = SplitTexts(words)
        ids = split.join(pa.array(split.values(self.words), pa.binary())).to_pylist()
        for i in whole:
            ids[i] = self._library_ids(texts[i].as_py())
        return ids


_ENCODERS: dict[tuple[str, bool], TextEncoder] = {}


def encoder(path: str, keeps_space: bool) -> TextEncoder:
    """This process's encoder for a file; Spark reuses its Python workers, and so the cache."""
    key = (path, keeps_space)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(path, keeps_space)
    return _ENCODERS[key]
