"""BPE encoding and decoding by a depth-first walk over a trie of distinct words.

The last token of a prefix's encoding is fixed by the prefix alone, and an
encoding is right exactly when every two neighbouring tokens are what BPE makes
of their joined characters.  So each trie node needs one state, its last token,
found from the states above it.  Words that begin alike share those nodes:
``thing``, ``things`` and ``thinking`` walk ``thin`` once.  Sorting the words
gives the depth-first order, and the path from the root is a stack.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fraudlake.llm.common import SplitTexts, WordCache, list_column, prepare
from fraudlake.llm.token_ids import plain_pieces

ENCODED_SCHEMA = "doc_id long, ids array<int>, decoded string"


class TrieBpe:
    """Encoder for a word-level BPE file (end-of-word suffix, white space dropped)."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.ranks = {tuple(m): i for i, m in enumerate(model["merges"])}
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.made_of = {a + b: (i, (a, b)) for (a, b), i in reversed(self.ranks.items())}
        self.borders: dict[str, tuple[list, list] | None] = {}
        self.fits: dict[tuple[str, str], bool] = {}  # pairs met before
        self.longest: dict[str, int] = {}  # by the last two characters, the length of the longest token
        for token in self.ids:
            body = token.removesuffix(self.suffix)
            end = token[len(body) - 2:] if len(body) > 1 else token
            self.longest[end] = max(len(body), self.longest.get(end, 0))
        self.pieces = WordCache(self._encode_new_pieces)
        self.words = WordCache(self._encode_words, limit=800_000)

    def merge(self, symbols: list[str]) -> list[str]:
        """Plain BPE: join the pair of lowest rank, leftmost first, until none is left."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(p, 1 << 30), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 30:
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def symbols(self, token: str) -> list[str]:
        """A token's characters; the end-of-word mark belongs to the last one."""
        body = token.removesuffix(self.suffix) if len(token) > len(self.suffix) else token
        return [*body[:-1], body[-1] + token[len(body):]]

    def _borders(self, token: str) -> tuple[list, list] | None:
        """What stands at the token's left and right border while it is put together.

        Each entry is (symbol, rank of the merge that takes it up).  None: BPE
        doesn't make this token of its own characters.
        """
        if token not in self.borders:
            self.borders[token] = None
            if self.merge(self.symbols(token)) == [token]:
                sides = []
                for side in (0, 1):
                    part, taken, steps = token, 1 << 30, []
                    while part:
                        steps.append((part, taken))
                        taken, pair = self.made_of.get(part, (0, None))
                        part = pair and pair[side]
                    sides.append(steps)
                self.borders[token] = tuple(sides)
        return self.borders[token]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether BPE keeps the two tokens apart exactly at their border.

        It joins them if two symbols that meet at the border have a merge that
        comes before either is taken up inside its own token; of equal merges
        the leftmost is done first.
        """
        for x, x_taken in self._borders(left)[1]:
            for y, y_taken in self._borders(right)[0]:
                rank = self.ranks.get((x, y), 1 << 30)
                if rank < x_taken and rank <= y_taken and rank < 1 << 30:
                    return False
        return True

    def _last_token(self, text: str, end: int, path: list[str], mark: str) -> str:
        """The last token of text[:end], from the states of the shorter prefixes."""
        longest = self.longest.get(text[max(0, end - 2):end] + mark, 2)
        for start in range(end - longest if end > longest else 0, end):
            token = text[start:end] + mark
            if token in self.ids and self._borders(token):
                if start == 0:
                    return token
                pair = path[start], token
                if (fits := self.fits.get(pair)) is None:
                    fits = self.fits[pair] = self._compatible(*pair)
                if fits:
                    return token
        raise ValueError(f"no token of the vocabulary ends {text[:end]!r}")

    def encode_pieces(self, pieces: list[str]) -> dict[str, list[str]]:
        """piece -> tokens, for distinct pieces, walking each shared prefix once."""
        if len(self.fits) > 500_000:
            self.fits.clear()
        out: dict[str, list[str]] = {}
        path, before = [""], ""  # path[i]: last token of the current word's first i characters
        for piece in sorted(pieces):
            shared = len(os.path.commonprefix((before, piece)))
            del path[min(shared, len(piece) - 1) + 1:]
            for end in range(len(path), len(piece)):
                path.append(self._last_token(piece, end, path, ""))
            tokens, end = [self._last_token(piece, len(piece), path, self.suffix)], len(piece)
            end -= len(tokens[0]) - len(self.suffix)
            while end:
                tokens.append(path[end])
                end -= len(path[end])
            out[piece] = tokens[::-1]
            before = piece
        return out

    def split(self, word: str) -> list[str]:
        """The pieces that merges never cross, special tokens included as they are."""
        if "<|" in word:
            return [p for part in self.special_split.split(word) if part
                    for p in ([part] if part in self.special else self._split_plain(part))]
        return self._split_plain(word)

    def _split_plain(self, word: str) -> list[str]:
        pieces = plain_pieces(word, keeps_space=False)
        if pieces is None:
            return [p for p, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word))]
        return pieces

    def _encode_new_pieces(self, pieces: list[str]) -> Iterator[tuple[bytes, str]]:
        tokens = self.encode_pieces([p for p in pieces if p not in self.special])
        for piece in pieces:
            row = [piece] if piece in self.special else tokens[piece]
            ids = [self.special[piece]] if piece in self.special else [self.ids[t] for t in row]
            yield array("i", ids).tobytes(), "".join([t + " " for t in row])

    def _encode_words(self, words: list[str]) -> Iterator[tuple[bytes, str]]:
        for found in self.pieces.values_of(map(self.split, words)):
            yield found[0] if len(found) == 1 else (b"".join([f[0] for f in found]), "".join([f[1] for f in found]))

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Packed 32-bit ids and decoded text of each whole text; a missing text counts as an empty one."""
        split = SplitTexts(pc.ascii_split_whitespace(pc.fill_null(texts, "")))
        values = split.values(self.words)
        ids, decoded = pa.array([v[0] for v in values], pa.binary()), pa.array([v[1] for v in values], pa.string())
        return split.join(ids), pc.utf8_slice_codeunits(split.join(decoded), 0, -1)


_CODECS: dict[str, TrieBpe] = {}


def codec(path: str) -> TrieBpe:
    """This process's codec, kept between tasks."""
    if path not in _CODECS:
        _CODECS[path] = TrieBpe(path)
    return _CODECS[path]


def encode_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text; other columns are ignored).

    Nothing is shuffled: each task walks the trie of the words it has not met yet.
    ``decoded`` joins the ids' tokens by one space, as the file (which names no
    decoder) defines.  A null or empty text gives no ids and an empty text;
    repeated rows stay repeated; an empty table gives an empty table.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer_file)
        for batch in batches:
            ids, decoded = bpe.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), list_column(ids.to_pylist(), pa.int32(), 4), decoded],
                ["doc_id", "ids", "decoded"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, ENCODED_SCHEMA)
