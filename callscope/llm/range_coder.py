"""Static range asymmetric numeral system for token ids.

All blocks share one frequency table. A block is coded by many interleaved
lanes, and many blocks are coded side by side, so that each step is one numpy
operation over thousands of lanes. Blocks do not depend on each other.
"""

from __future__ import annotations

import numpy as np

LANES = 128
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class FrequencyTable:
    """Symbol frequencies scaled to a power of two; every counted symbol keeps at least one slot."""

    def __init__(self, counts: np.ndarray, bits: int | None = None):
        counts = np.asarray(counts, np.float64)
        seen = counts > 0
        if not seen.any():
            counts, seen = np.ones(1), np.ones(1, bool)
        self.bits = bits or max(12, int(seen.sum()).bit_length() + 4)
        total = 1 << self.bits
        scaled = np.where(seen, np.maximum(1, np.floor(counts * (total / counts.sum()))), 0).astype(np.int64)
        excess = int(scaled.sum()) - total
        for symbol in np.argsort(-scaled, kind="stable"):
            change = min(excess, int(scaled[symbol]) - 1) if excess > 0 else excess
            scaled[symbol] -= change
            excess -= change
            if not excess:
                break
        self.frequency = scaled.astype(np.uint64)
        self.before = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self._symbols = None

    @property
    def symbols(self) -> np.ndarray:
        """The symbol of each slot."""
        if self._symbols is None:
            self._symbols = np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))
        return self._symbols


def _order(lengths: list[int], lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks by falling number of steps, their steps, and how many blocks are still active at each step."""
    steps = -(-np.array(lengths, np.int64) // lanes)
    order = np.argsort(-steps, kind="stable")
    active = np.searchsorted(-steps[order], -np.arange(steps.max(initial=0)), "left")
    return order, steps, active


def encode_blocks(blocks: list[np.ndarray], table: FrequencyTable, lanes: int = LANES) -> list[bytes]:
    """Code each array of ids: the final state of each lane, then the 32-bit words in reading order."""
    order, steps, active = _order([len(block) for block in blocks], lanes)
    most = int(steps.max(initial=0))
    symbols = np.full((len(blocks), most * lanes), int(table.frequency.argmax()), np.uint32)
    for row, k in enumerate(order):
        symbols[row, :len(blocks[k])] = blocks[k]
    symbols = symbols.reshape(len(blocks), most, lanes)
    words = np.zeros(symbols.shape, np.uint32)
    written = np.zeros(symbols.shape, bool)
    state = np.full((len(blocks), lanes), _LOW, np.uint64)
    bits, room = np.uint64(table.bits), np.uint64(63 - table.bits)
    for step in range(most - 1, -1, -1):
        rows = active[step]
        now, x = symbols[:rows, step], state[:rows]
        frequency = table.frequency[now]
        full = x >= frequency << room
        words[:rows, step] = x.astype(np.uint32)
        written[:rows, step] = full
        x = np.where(full, x >> _WORD, x)
        share = x // frequency
        state[:rows] = (share << bits) + (x - share * frequency) + table.before[now]
    coded: list[bytes] = [b""] * len(blocks)
    for row, k in enumerate(order):
        if steps[k]:
            body = words[row, :steps[k]][written[row, :steps[k]]]
            coded[k] = state[row].astype("<u8").tobytes() + body.astype("<u4").tobytes()
    return coded


def decode_blocks(coded: list[bytes], lengths: list[int], table: FrequencyTable, lanes: int = LANES) -> list[np.ndarray]:
    """The ids of each coded block; ``lengths`` are their numbers of ids."""
    order, steps, active = _order(lengths, lanes)
    most, head = int(steps.max(initial=0)), lanes * 8
    symbols = np.zeros((len(coded), most, lanes), np.uint32)
    state = np.zeros((len(coded), lanes), np.uint64)
    bodies, position, place = [], np.zeros(len(coded), np.int64), 0
    for row, k in enumerate(order):
        if steps[k]:
            state[row] = np.frombuffer(coded[k], "<u8", lanes)
            bodies.append(np.frombuffer(coded[k], "<u4", offset=head))
            position[row] = place
            place += len(bodies[-1])
    stream = np.concatenate([*bodies, np.zeros(1, np.uint32)]).astype(np.uint64)
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    for step in range(most):
        rows = active[step]
        x = state[:rows]
        slot = x & mask
        now = table.symbols[slot]
        symbols[:rows, step] = now
        x = table.frequency[now] * (x >> bits) + slot - table.before[now]
        empty = x < _LOW
        taken = np.cumsum(empty, axis=1)
        source = (position[:rows, None] + taken - 1)[empty]
        x[empty] = x[empty] << _WORD | stream[source]
        position[:rows] += taken[:, -1]
        state[:rows] = x
    found: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(coded)
    for row, k in enumerate(order):
        found[k] = symbols[row].reshape(-1)[:lengths[k]]
    return found
