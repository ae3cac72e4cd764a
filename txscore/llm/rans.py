"""Range asymmetric numeral system over blocks of token ids.

Many lanes share one stream of 32-bit words: id ``i`` belongs to lane
``i % lanes``, and a row of one id for each lane is coded at a time. States
have 64 bits, so a lane gives or takes one word a row at most.
"""

from __future__ import annotations

import numpy as np

LOW = np.uint64(1 << 31)
U32 = np.uint64(32)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in order, and their shares of a power of two, each 1 at least."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << max(12, int(len(symbols)).bit_length() + 2)
    freqs = np.maximum(1, counts * total // counts.sum())
    order = np.argsort(-counts, kind="stable")
    while off := total - int(freqs.sum()):
        most = order[: max(1, min(len(order), abs(off)))]
        if off > 0:
            freqs[most[0]] += off
        else:
            give = np.minimum(freqs[most] - 1, 1)
            freqs[most] -= give
    return symbols.astype(np.uint32), freqs.astype(np.uint32)


class Coder:
    """Codes blocks of ids with one shared frequency table."""

    def __init__(self, symbols: np.ndarray, freqs: np.ndarray):
        self.symbols, self.freqs = symbols, freqs.astype(np.uint64)
        total = int(self.freqs.sum())
        self.bits = np.uint64(total.bit_length() - 1)
        self.mask = np.uint64(total - 1)
        self.places = np.zeros(int(symbols.max(initial=0)) + 1, np.int32)
        self.places[symbols] = np.arange(len(symbols))
        self.starts = np.concatenate(([0], np.cumsum(self.freqs)[:-1])).astype(np.uint64)

    def encode(self, ids: np.ndarray, lanes: int, every: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words of a block, and a checkpoint for each ``every`` rows: the
        lanes' states and how many words come before."""
        at = self.places[ids]
        freqs, starts = self.freqs[at], self.starts[at]
        limits = freqs << (np.uint64(63) - self.bits)
        x = np.full(lanes, LOW)
        rows = -(-len(ids) // lanes)
        words: list[np.ndarray] = [np.empty(0, np.uint32)] * rows
        states = []
        for r in range(rows - 1, -1, -1):
            row = slice(r * lanes, min(len(ids), (r + 1) * lanes))
            y, f = x[: row.stop - row.start], freqs[row]
            full = y >= limits[row]
            words[r] = y[full].astype(np.uint32)
            y[full] >>= U32
            q = y // f
            y[:] = (q << self.bits) + (y - q * f) + starts[row]
            if r % every == 0:
                states.append(x.copy())
        before = np.concatenate(([0], np.cumsum([len(w) for w in words])))[:-1][::every]
        return np.concatenate([np.empty(0, np.uint32), *words]), np.array(states[::-1], dtype=np.uint64).reshape(-1, lanes), before.astype(np.int64)

    def decode(self, words: np.ndarray, states: np.ndarray, before: np.ndarray, n: int, every: int, first: int = 0) -> np.ndarray:
        """The ids of a block of ``n``, from checkpoint ``first`` on."""
        if not n:
            return np.empty(0, np.uint32)
        slots = np.repeat(np.arange(len(self.symbols), dtype=np.int32), self.freqs.astype(np.int64))
        x, at, lanes = states[first].copy(), int(before[first]), states.shape[1]
        out = np.empty(n - first * every * lanes, np.uint32)
        for i in range(0, len(out), lanes):
            y = x[: min(lanes, len(out) - i)]
            slot = y & self.mask
            s = slots[slot]
            out[i : i + len(y)] = s
            y[:] = self.freqs[s] * (y >> self.bits) + slot - self.starts[s]
            empty = np.flatnonzero(y < LOW)
            y[empty] = (y[empty] << U32) | words[at : at + len(empty)]
            at += len(empty)
        return self.symbols[out]
