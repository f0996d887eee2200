"""Split text into the pieces that a byte-level BPE encodes separately, without a regex.

Every code point is reduced to a symbol: its class, and for white space and
apostrophes what follows them. A small automaton over these symbols tells where
pieces begin. Its steps are functions from state to state, and composing such
functions is associative, so a long text is cut into rows that are scanned side
by side: first each row's composed function, then the state in which each row
starts, then the boundaries.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import regex

# Symbols. A white space is LAST if something else than white space follows it.
LETTER, NUMBER, OTHER, BLANK_LAST, SPACE_LAST, SPACE, SHORT, LONG, END = range(9)
# States, named for what has just been read; FRESH always begins a new piece.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_BLANK, IN_SPACE, ONE_MORE, TWO_MORE = range(8)
ROW = 512

#: What each symbol leads to, and the states in which it continues the piece instead of beginning one.
_RULES = {
    LETTER: (IN_LETTERS, {IN_LETTERS, AFTER_BLANK, ONE_MORE, TWO_MORE}),
    NUMBER: (IN_NUMBERS, {IN_NUMBERS, AFTER_BLANK}),
    OTHER: (IN_OTHER, {IN_OTHER, AFTER_BLANK}),
    BLANK_LAST: (AFTER_BLANK, set()),
    SPACE_LAST: (FRESH, set()),
    SPACE: (IN_SPACE, {IN_SPACE}),
    SHORT: (ONE_MORE, {IN_OTHER, AFTER_BLANK}),  # 's 't 'm 'd
    LONG: (TWO_MORE, {IN_OTHER, AFTER_BLANK}),  # 're 've 'll
    END: (FRESH, set()),
}


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins, by symbol and state."""
    following = np.zeros((9, 8), dtype=np.uint8)
    begins = np.ones((9, 8), dtype=bool)
    for symbol, (state, continues) in _RULES.items():
        following[symbol] = state
        begins[symbol, list(continues)] = False
    following[LETTER, ONE_MORE], following[LETTER, TWO_MORE] = FRESH, ONE_MORE
    # An apostrophe inside a run of other characters is one of them.
    following[SHORT, [IN_OTHER, AFTER_BLANK]] = following[LONG, [IN_OTHER, AFTER_BLANK]] = IN_OTHER
    return following, begins


FOLLOWING, BEGINS = _tables()


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "!" for c in range(0x110000))
    for symbol, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            classes[run.start() : run.end()] = symbol
    return classes


def _symbols(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    symbols = _classes()[points]
    symbols[ends] = END
    # One or two code points further on; texts are parted by END, so none sees the next text.
    after = np.append(symbols[1:], END)
    solid = (after != SPACE) & (after != END)
    spaces = symbols == SPACE
    symbols[spaces & solid] = SPACE_LAST
    symbols[spaces & solid & (points == ord(" "))] = BLANK_LAST
    marks = np.flatnonzero((points == ord("'")) & (symbols == OTHER))
    padded = np.append(points, [0, 0])
    one, two = padded[marks + 1], padded[marks + 2]
    symbols[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(ord(a) << 32) | ord(b) for a, b in ("re", "ve", "ll")]
    symbols[marks[np.isin((one.astype(np.int64) << 32) | two, pairs)]] = LONG
    return symbols


def _starts(symbols: np.ndarray) -> np.ndarray:
    """Positions at which a piece begins."""
    rows = -(-len(symbols) // ROW)
    grid = np.full(rows * ROW, END, dtype=np.uint8)
    grid[: len(symbols)] = symbols
    columns = np.ascontiguousarray(grid.reshape(rows, ROW).T)
    # Each row's function: where it leads from each of the eight states.
    leads = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    flat = FOLLOWING.ravel()
    for column in columns:
        leads = flat[(column.astype(np.uint8) << 3)[:, None] | leads]
    # Compose the functions of all earlier rows, doubling the reach each time.
    reach = 1
    while reach < rows:
        leads[reach:] = np.take_along_axis(leads[reach:], leads[:-reach].copy(), axis=1)
        reach *= 2
    state = np.concatenate([[FRESH], leads[:-1, FRESH]]).astype(np.uint8)
    begins = np.empty(columns.shape, dtype=bool)
    flat_begins = BEGINS.ravel()
    for i, column in enumerate(columns):
        at = (column << 3) | state
        begins[i] = flat_begins[at]
        state = flat[at]
    return np.flatnonzero(begins.T.ravel()[: len(symbols)])


def split_texts(texts: list[str]) -> list[list[str]]:
    """The pieces of each text, in order; joined they are the text again."""
    joined = "\0".join(texts) + "\0"
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(lengths + 1) - 1
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = _starts(_symbols(points, ends))
    # The separators begin pieces of their own: the last piece of each text stops there.
    bounds = starts.tolist()
    pieces = [joined[a:b] for a, b in zip(bounds, bounds[1:] + [len(joined)], strict=True)]
    closes = np.searchsorted(starts, ends).tolist()
    return [pieces[a + 1 : b] for a, b in zip([-1, *closes[:-1]], closes, strict=True)]
