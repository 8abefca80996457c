"""Deficit round-robin scheduling of token queues, with random access to any point in the schedule.

Based on Shreedhar and Varghese, "Efficient Fair Queuing Using Deficit Round-Robin" (1996). In each
cycle, every non-empty queue receives a quantum: its share of one window. It emits as many whole
tokens as its deficit covers and carries the remainder to its next turn. Quanta change only when a
queue is exhausted and its share is redistributed, so the deficits at the start of any cycle can be
computed from a table with one row per queue. Each partition therefore starts with exactly the
deficits left by the preceding partitions.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Deficits are fixed-point integers, so rounding is identical across tasks.
_UNITS_PER_TOKEN = 1 << 16
_CYCLES_PER_BATCH = 2048


class Turns(NamedTuple):
    """Consecutive turns of one queue: queue offsets, mixed-stream offsets and token counts."""

    in_queue: np.ndarray
    in_stream: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class Mixture:
    """A schedule of queue sizes plus each phase's first cycle, cumulative credit and quanta."""

    sizes: np.ndarray
    first_cycles: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(cls, sizes: list[int], weights: list[float], window: int) -> "Mixture":
        """Build the schedule. Zero-weight queues are served last, in proportion to their size."""
        required_credit = np.array(sizes, np.int64) * _UNITS_PER_TOKEN
        cycle = 0
        credit = np.zeros_like(required_credit)
        phases = []
        while (credit < required_credit).any():
            shares = np.where(credit < required_credit, weights, 0.0)
            shares = (
                shares if shares.any() else (required_credit - credit).astype(float)
            )
            quanta = np.ceil(shares / shares.sum() * window * _UNITS_PER_TOKEN).astype(
                np.int64
            )
            phases.append((cycle, credit, quanta))
            is_active = quanta > 0
            num_cycles = int(
                np.min(-((credit - required_credit)[is_active] // quanta[is_active]))
            )
            cycle = cycle + num_cycles
            credit = np.minimum(credit + num_cycles * quanta, required_credit)
        phases.append((cycle, credit, np.zeros_like(required_credit)))
        return cls(np.array(sizes, np.int64), *map(np.array, zip(*phases)))

    def turns(self, queue: int, start: int, end: int) -> Turns:
        """Return the turns in which ``queue`` emits its tokens in the range ``[start, end)``."""
        first_cycle, last_cycle = self._cycle_sending(queue, np.array([start, end - 1]))
        if last_cycle - first_cycle < end - start:
            cycles = np.arange(first_cycle, last_cycle + 1)
        else:  # The queue averages under one token per cycle, so skip its empty turns.
            cycles = np.unique(self._cycle_sending(queue, np.arange(start, end)))
        cycle_batches = np.split(
            cycles, range(_CYCLES_PER_BATCH, len(cycles), _CYCLES_PER_BATCH)
        )
        return Turns(
            *np.hstack([self._turns_in(batch, queue) for batch in cycle_batches])
        )

    def _turns_in(self, cycles: np.ndarray, queue: int) -> np.ndarray:
        emitted, deficits, quanta = self._state_before(cycles)
        turn_sizes = np.minimum(
            (deficits + quanta) // _UNITS_PER_TOKEN, self.sizes - emitted
        )
        stream_offsets = emitted.sum(axis=1) + turn_sizes[:, :queue].sum(axis=1)
        return np.stack([emitted[:, queue], stream_offsets, turn_sizes[:, queue]])

    def _state_before(
        self, cycles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each queue's emitted token count, deficit and quantum at each cycle's start."""
        phase = np.searchsorted(self.first_cycles, cycles, side="right") - 1
        quanta = self.quanta[phase]
        credit = (
            self.credits[phase] + (cycles - self.first_cycles[phase])[:, None] * quanta
        )
        return *np.divmod(credit, _UNITS_PER_TOKEN), quanta

    def _cycle_sending(self, queue: int, positions: np.ndarray) -> np.ndarray:
        required_credit = (positions + 1) * _UNITS_PER_TOKEN
        phase = np.searchsorted(self.credits[:, queue], required_credit) - 1
        shortfall = required_credit - self.credits[phase, queue]
        return self.first_cycles[phase] + (shortfall - 1) // self.quanta[phase, queue]
