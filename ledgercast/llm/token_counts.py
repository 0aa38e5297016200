"""Exact token counts of byte-level BPE tokenizers by finite-state transducers.

Two transducers are compiled from the tokenizer's file:

* The *splitter* reads character classes and marks where words start.  Texts of
  a batch are laid end to end and cut into chunks of equal width.  Every chunk
  is read from all states at once, which gives its state map; a parallel prefix
  scan composes the maps, so each chunk's true first state is known without
  reading the text in order.
* The *word transducer* reads a word's bytes; each transition carries the number
  of tokens that the byte adds to the word's encoding (it can be negative, when a
  longer token replaces several).  It rests on a property of BPE: a split into
  tokens is the encoding if and only if each neighbouring pair is the encoding
  of its own text.  States are made when a text first needs them.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from ledgercast.llm.files import on_executors

# Character classes.  The letters s t m d / r v / l / e can belong to the
# contractions 's 't 'm 'd 're 've 'll.
LETTER, STMD, RV, ELL, EE, NUMBER, SPACE, WHITE, QUOTE, SYMBOL, END = range(11)
CLASSES = 11
# What a state says of the word being read: nothing yet, a run of one kind, a
# lone space that takes the run after it, an apostrophe that began a word, or a
# contraction that lacks its last letter.
FRESH, LETTERS, NUMBERS, SYMBOLS, BLANKS, LONE_SPACE, APOSTROPHE, CONTRACTION = range(8)
STATES = 8
RUN = {**dict.fromkeys((LETTER, STMD, RV, ELL, EE), LETTERS), NUMBER: NUMBERS,
       **dict.fromkeys((QUOTE, SYMBOL), SYMBOLS)}
WHITE_SPACE = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WIDTH = 256
PIECE = 1 << 22
REMEMBERED = 800_000
# A place where a token may still be growing, packed into one integer: the trie
# node of its text so far, the token before it (0: none), and the count there.
NODE = (1 << 20) - 1
BEFORE = 20
COUNT = 40
ROOT = 1


def _step(state: int, kind: int, following: int) -> tuple[int, bool]:
    """The splitter's next state, and whether this character starts a word."""
    if kind == END:
        return FRESH, True
    if state == CONTRACTION:
        return FRESH, False
    if state == APOSTROPHE:
        if kind == STMD:
            return FRESH, False
        if (kind == RV and following == EE) or (kind == following == ELL):
            return CONTRACTION, False
        state = SYMBOLS
    if kind in (SPACE, WHITE):
        if following in RUN:
            return (LONE_SPACE if kind == SPACE else FRESH), True
        return BLANKS, state != BLANKS
    run = RUN[kind]
    if state == LONE_SPACE or state == run:
        return run, False
    return (APOSTROPHE if kind == QUOTE else run), True


def _byte_alphabet() -> dict[int, str]:
    """The characters that stand for bytes in byte-level vocabularies: printable
    Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenCounter:
    """Counts tokens as the tokenizer in a byte-level BPE ``.json`` file gives them."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        split = spec.get("pre_tokenizer") or {}
        if (spec["model"]["type"] != "BPE" or spec.get("normalizer") or split.get("type") != "ByteLevel"
                or split.get("add_prefix_space") or not split.get("use_regex", True)):
            raise ValueError("only byte-level BPE tokenizers with the standard split are supported")
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.model = Tokenizer.from_str(content.decode()).model
        self._compile_splitter()
        self._compile_trie(list(spec["model"]["vocab"]))
        self._forget()

    def _compile_splitter(self) -> None:
        table = [_step(s, k, f) for k in range(CLASSES) for f in range(CLASSES) for s in range(STATES)]
        self.next_state = np.array([t[0] for t in table], np.uint16)
        self.starts = np.array([t[1] for t in table], bool)
        kinds = {"L": LETTER, "N": NUMBER}
        self.kind = np.array([kinds.get(unicodedata.category(chr(c))[0], SYMBOL) for c in range(0x110000)], np.uint16)
        self.kind[WHITE_SPACE] = WHITE
        for letters, kind in (("stmd", STMD), ("rv", RV), ("l", ELL), ("e", EE), (" ", SPACE), ("'", QUOTE)):
            self.kind[[ord(c) for c in letters]] = kind

    def _compile_trie(self, tokens: list[str]) -> None:
        """Nodes of the tokens' prefixes, and the number of the token that ends at a node."""
        byte = {symbol: b for b, symbol in _byte_alphabet().items()}
        self.tokens = ["", *tokens]
        self.children: dict[int, int] = {}
        self.ends = {}
        for number, token in enumerate(self.tokens):
            node = ROOT
            for symbol in token:
                node = self.children.setdefault(node << 8 | byte[symbol], len(self.children) + ROOT + 1)
            self.ends[node] = number
        del self.ends[ROOT]

    def _forget(self) -> None:
        self.words: dict[str, int] = {}
        self.moves: dict[int, tuple[int, int]] = {}
        self.states: list[tuple[int, ...]] = [(ROOT,)]
        self.numbers: dict[tuple[int, ...], int] = {self.states[0]: 0}
        self.adjacent: dict[int, bool] = {}

    def word_starts(self, text: str, breaks: np.ndarray) -> np.ndarray:
        """Where words start in ``text``, the characters at ``breaks`` being ends of texts."""
        kind = self.kind[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        kind[breaks] = END
        size = len(kind)
        kind = np.concatenate((kind, np.full(-size % WIDTH + 1, END, np.uint16)))
        symbols = np.ascontiguousarray(((kind[:-1] * CLASSES + kind[1:]) * STATES).reshape(-1, WIDTH).T)
        maps = np.repeat(np.arange(STATES, dtype=np.uint16)[:, None], symbols.shape[1], axis=1)
        for column in symbols:
            maps = self.next_state.take(maps + column)
        span = 1
        while span < maps.shape[1]:
            maps[:, span:] = np.take_along_axis(maps[:, span:], maps[:, :-span].astype(np.intp), axis=0)
            span *= 2
        state = np.concatenate((np.array([FRESH], np.uint16), maps[FRESH, :-1]))
        marks = np.empty(symbols.shape, bool)
        for i, column in enumerate(symbols):
            move = state + column
            marks[i] = self.starts.take(move)
            state = self.next_state.take(move)
        return np.flatnonzero(marks.T.reshape(-1)[:size])

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the text of two tokens is encoded as just these two."""
        known = self.adjacent.get(left << BEFORE | right)
        if known is None:
            pair = [t for t in (self.tokens[left], self.tokens[right]) if t]
            known = [t.value for t in self.model.tokenize("".join(pair))] == pair
            self.adjacent[left << BEFORE | right] = known
        return known

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """Make the transition: a state lists each place where a token may still be
        growing, with counts relative to the text read so far."""
        growing, last, added = [], 0, 0
        for place in self.states[state]:
            node = self.children.get((place & NODE) << 8 | byte)
            if node:
                growing.append(place - (place & NODE) + node)
                token = self.ends.get(node)
                if token and not last and self._stay_apart(place >> BEFORE & NODE, token):
                    last, added = token, (place >> COUNT) + 1
        reached = (*[place - (added << COUNT) for place in growing], last << BEFORE | ROOT)
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        self.moves[state << 8 | byte] = number, added
        return number, added

    def word(self, word: str) -> int:
        state = total = 0
        moves = self.moves
        for byte in word.encode("utf-8", "surrogatepass"):
            state, added = moves.get(state << 8 | byte) or self._move(state, byte)
            total += added
        self.words[word] = total
        return total

    def _count_pieces(self, pieces: list[str]) -> np.ndarray:
        text = "\n".join(pieces) + "\n"
        breaks = np.cumsum([len(p) + 1 for p in pieces]) - 1
        starts = self.word_starts(text, breaks)
        known, word = self.words, self.word
        places = starts.tolist()
        counts = np.fromiter((known.get(w) or word(w) for w in
                              (text[a:b] for a, b in zip(places, [*places[1:], len(text)]))),
                             np.int64, len(places))
        counts[np.searchsorted(starts, breaks)] = 0
        first = np.searchsorted(starts, np.concatenate(([0], breaks[:-1] + 1)))
        if len(known) > REMEMBERED or len(self.moves) > REMEMBERED:
            self._forget()
        return np.add.reduceat(counts, first)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text.  Special tokens' strings count as one token each."""
        totals = [0] * len(texts)
        pieces: list[str] = []
        owners: list[int] = []
        held = 0

        def flush() -> None:
            for owner, n in zip(owners, self._count_pieces(pieces).tolist()):
                totals[owner] += n

        for i, text in enumerate(texts):
            parts = [text]
            for special in self.special:
                parts = [p for part in parts for p in part.split(special)]
            totals[i] += len(parts) - 1
            pieces += parts
            owners += [i] * len(parts)
            held += len(text)
            if held > PIECE:
                flush()
                pieces, owners, held = [], [], 0
        if pieces:
            flush()
        return totals


def token_counts(docs: DataFrame, tokenizer: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file.  Whole texts
    are counted, without added begin or end tokens; a null text counts as empty
    (0 tokens).  ``over_limit`` says whether ``n_tokens`` exceeds ``limit``.
    """
    counter = on_executors(docs.sparkSession, tokenizer, TokenCounter)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(counter().count(texts.to_pylist()), pa.int64())

    whole = F.coalesce(F.col(text), F.lit(""))
    return (docs.select(F.col(key).alias(key), F.octet_length(whole).cast("long").alias("n_bytes"),
                        count(whole).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
